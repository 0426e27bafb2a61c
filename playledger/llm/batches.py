"""Task-side text utilities: split Arrow batches into size-bounded blocks and view them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from playledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
)

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_ROW_BYTES = 64
_SPACE = 0x20


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of roughly ``block_bytes`` over strings or token lists, without splitting any text."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy() + _ROW_BYTES, block_bytes)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of texts. ``func`` must return one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts):
                values = func(texts[block])
                yield (
                    pa.array(values, arrow_type)
                    if isinstance(values, list)
                    else values.cast(arrow_type)
                )

    return text_udf


def make_batch_builder(schema: str) -> Callable[[Iterable], pa.RecordBatch]:
    """Return a function that builds a record batch with the given Spark schema from columns in schema order."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def cast_column(column, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    return lambda columns: pa.record_batch(
        list(map(cast_column, columns, arrow_schema)), schema=arrow_schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. ``func`` yields output columns with any number of rows."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Iterable]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to row blocks sized by ``text``. ``func`` yields output columns with any number of rows."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], block_bytes):
                yield from func(batch[block])

    return map_batches(df, process_blocks, schema)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as its own batch. Intended for rows that hold entire arrays."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap all values in a single-row list array."""
    return as_lists(values, np.array([0, len(values)]))


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_list_fields(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into each struct's parent list index, followed by the named numeric fields."""
    structs = lists.flatten()
    return [
        offsets_to_group_ids(get_list_offsets(lists)),
        *(structs.field(name).to_numpy() for name in names),
    ]


def to_code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the string offsets."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"), sizes_to_offsets(
        list(map(len, strings))
    )


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map ``func`` over the characters, calling it once per distinct character."""
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        func(chr(code_point)) for code_point in distinct_points.tolist()
    ]
    return lookup.take(code_points)


class Bytes(NamedTuple):
    """Byte strings stored as a contiguous buffer (``data``) and offsets into it (``bounds``)."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        """Create a view of the texts' UTF-8 bytes, treating nulls as empty."""
        texts = as_bytes(texts)
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
        """Copy the given byte ranges into an Arrow array with one element per range."""
        return Bytes(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).to_arrow()

    def without(self, starts: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
        """Return the strings with the given byte ranges removed. Ranges must be sorted, disjoint and non-empty."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, starts + sizes]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = sizes_to_offsets(sizes)[np.searchsorted(starts, self.bounds)]
        return Bytes(self.data[keep_mask], self.bounds - removed_before).to_arrow()


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))


def find_word_boundaries(texts: Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. Words are delimited by ASCII whitespace."""
    in_word = np.pad(~_is_whitespace(texts.data), 1)
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def split_words(texts: pa.Array, lower: bool = False) -> tuple[Bytes, np.ndarray]:
    """Return the words of all texts, each with one trailing space, and the word offsets of the texts.

    Words are delimited by ASCII whitespace. If ``lower`` is set, ASCII letters are lowercased.
    """
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    data, offsets = Bytes.of(pc.binary_join_element_wise(as_bytes(texts), empty, space))
    is_space = _is_whitespace(data)
    is_word_end = is_space & ~np.roll(is_space, 1)
    normalized = data[~is_space | is_word_end]
    ends = np.flatnonzero(_is_whitespace(normalized))
    normalized[ends] = _SPACE
    if lower:
        normalized |= ((normalized >= ord("A")) & (normalized <= ord("Z"))) * np.uint8(
            ord("a") - ord("A")
        )
    return Bytes(normalized, np.append(0, ends + 1)), np.searchsorted(
        np.flatnonzero(is_word_end), offsets
    )
