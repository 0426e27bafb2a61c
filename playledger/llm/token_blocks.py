"""Encode a corpus as blocks of word ids, about half a million tokens per row. Frequent words get the smallest ids.

Texts are first dictionary-encoded in chunks (*volumes*) of several blocks. Each chunk contributes one row per
distinct word to the vocabulary join, so no word becomes a hot key.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
)

from playledger.llm import varints
from playledger.llm.arrays import sizes_to_offsets, find_run_offsets
from playledger.llm.batches import (
    as_lists,
    as_one_list,
    make_batch_builder,
    iter_block_slices,
    map_blocks,
    split_words,
)
from playledger.llm.corpus import hint_shuffle_hash, add_global_index
from playledger.sources.workspace import Scratch

UNKNOWN_ID = 0
VOLUME_BYTES = 32 << 20
BLOCK_TOKENS = 1 << 19

_DOCUMENTS_SCHEMA = "doc_ids array<long>, trains array<boolean>, sizes array<long>"


def _compute_block_offsets(trains: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return block offsets into a chunk's texts. A block never mixes training and non-training texts."""
    return find_run_offsets(trains, sizes_to_offsets(sizes)[:-1] // BLOCK_TOKENS)


def _dictionary_encode_chunk(volume: pa.RecordBatch) -> Iterator[list]:
    volume = volume.sort_by("trains")
    tokenized = (
        split_words(volume["text"][part], lower=True)
        for part in iter_block_slices(volume["text"])
    )
    words, word_offsets = zip(
        *(
            (tokens.to_arrow().cast(pa.binary()), offsets)
            for tokens, offsets in tokenized
        )
    )
    words = pa.concat_arrays(words).dictionary_encode()
    counts = np.concatenate(list(map(np.diff, word_offsets)))
    dictionary = pa.concat_arrays(
        [pc.binary_slice(words.dictionary, 0, -1), pa.array([b""])]
    )
    codes = np.insert(
        words.indices.to_numpy(), np.cumsum(counts), len(words.dictionary)
    )

    sizes = counts + 1
    trains = volume["trains"].to_numpy(zero_copy_only=False)
    offsets = sizes_to_offsets(sizes)
    train_counts = np.zeros(len(dictionary), np.int64)
    packed = []
    for start, stop in pairwise(_compute_block_offsets(trains, sizes)):
        block_codes = codes[offsets[start] : offsets[stop]]
        if trains[start]:
            train_counts += np.bincount(block_codes, minlength=len(train_counts))
        packed.append(varints.pack(block_codes))
    yield list(
        map(
            as_one_list,
            (
                volume["doc_id"],
                trains,
                sizes,
                dictionary,
                train_counts,
                pa.concat_arrays(packed),
            ),
        )
    )


def build_encoded_chunks(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """Dictionary-encode (doc_id, text, trains) rows into chunks whose tokens index the chunk's own ``words``.

    Tokens are the ASCII-lowercased words followed by an end-of-text marker, represented as an empty word.
    ``counts`` holds each word's frequency in the chunk's training texts.
    """
    schema = f"{_DOCUMENTS_SCHEMA}, words array<binary>, counts array<long>, tokens array<binary>"
    chunks = map_blocks(docs, _dictionary_encode_chunk, schema, VOLUME_BYTES)
    return scratch.store(chunks.withColumn("volume", monotonically_increasing_id()))


def build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and a one-based ``id`` assigned by descending count."""
    chunk_counts = chunks.select(
        inline(arrays_zip("words", "counts")).alias("word", "count")
    )
    counts = (
        chunk_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with Scratch(chunks.sparkSession) as scratch:
        ranked = add_global_index(scratch, scratch.store(counts), desc("count"), "word")
        return scratch.result(
            ranked.select("word", "count", (col("index") + 1).alias("id"))
        )


def build_token_id_blocks(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each numbered ``block`` with vocabulary ids as ``tokens``. Unknown words map to :data:`UNKNOWN_ID`."""
    schema = "doc_ids array<long>, sizes array<long>, trains boolean, tokens binary"
    build_batch = make_batch_builder(schema)

    def remap_tokens(volume: pa.Table, id_mapping: pa.Table) -> pa.Table:
        doc_ids, trains, sizes, tokens = (
            column[0].values for column in volume.columns[2:]
        )
        ids = np.full(volume["n_words"][0].as_py(), UNKNOWN_ID)
        ids[id_mapping["code"].to_numpy()] = id_mapping["id"].to_numpy()
        packed = [
            varints.pack(ids[varints.unpack(tokens[i : i + 1])])
            for i in range(len(tokens))
        ]
        offsets = _compute_block_offsets(
            trains.to_numpy(zero_copy_only=False), sizes.to_numpy()
        )
        columns = (
            as_lists(doc_ids, offsets),
            as_lists(sizes, offsets),
            trains.take(offsets[:-1]),
            pa.concat_arrays(packed),
        )
        return pa.Table.from_batches([build_batch(columns)])

    chunk_words = chunks.select(
        col("volume").alias("asker"), posexplode("words").alias("code", "word")
    )
    id_mapping = chunk_words.join(hint_shuffle_hash(vocabulary), "word").select(
        "asker", "code", "id"
    )
    chunk_tokens = chunks.select(
        "volume", size("words").alias("n_words"), "doc_ids", "trains", "sizes", "tokens"
    )
    blocks = (
        chunk_tokens.groupBy("volume")
        .cogroup(id_mapping.groupBy("asker"))
        .applyInArrow(remap_tokens, schema)
    )
    return blocks.withColumn("block", monotonically_increasing_id())
