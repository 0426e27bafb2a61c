"""Varint (LEB128) encoding for lists of integers from 0 to 2^56 - 1, with seven data bits per byte.

Conversion is vectorized over whole arrays, holding all bytes of a value in one machine word. When nearly all
values fit in one byte, as is typical for counts, a fast path converts only the multibyte values.
"""

import numpy as np
import pyarrow as pa

from playledger.llm.arrays import sizes_to_offsets
from playledger.llm.batches import Bytes

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_CONTINUATION_MASKS = _LOW_BYTE_MASKS & np.uint64(0x8080808080808080)
_MAX_MULTIBYTE_FRACTION = 1 / 8


def _words_at_every_byte(data: np.ndarray, word_type: np.dtype) -> np.ndarray:
    return np.ndarray(len(data) - word_type.itemsize + 1, word_type, data, strides=1)


def _find_continuation_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of bytes with the continuation bit set, and the index of the value each belongs to."""
    positions = np.flatnonzero(data >= 0x80)
    return positions, positions - np.arange(len(positions))


def _pack_mostly_small(
    values: np.ndarray, multibyte_indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    data = values.astype(np.uint8)
    encoded = Bytes.of(pack(values[multibyte_indices])).data
    data[multibyte_indices] = encoded[encoded < 0x80]
    positions, value_indices = _find_continuation_bytes(encoded)
    insert_at = multibyte_indices[value_indices]
    return Bytes(
        np.insert(data, insert_at, encoded[positions]),
        bounds + np.searchsorted(insert_at, bounds),
    ).to_arrow()


def _unpack_mostly_small(data: np.ndarray) -> np.ndarray:
    values, (positions, value_indices) = data[data < 0x80].astype(
        np.int64
    ), _find_continuation_bytes(data)
    while len(positions):
        is_most_significant = np.append(value_indices[1:] != value_indices[:-1], True)
        active_indices = value_indices[is_most_significant]
        values[active_indices] = (values[active_indices] << 7) | (
            data[positions[is_most_significant]] & 0x7F
        )
        positions = positions[~is_most_significant]
        value_indices = value_indices[~is_most_significant]
    return values


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode each group of values as one byte string. Without ``bounds``, all values form a single group."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    max_bytes = -(-int(values.max(initial=0)).bit_length() // 7)
    if max_bytes <= 1:
        return Bytes(values.astype(np.uint8), bounds).to_arrow()
    if np.count_nonzero(is_multibyte := values >= 0x80) < _MAX_MULTIBYTE_FRACTION * len(
        values
    ):
        return _pack_mostly_small(values, np.flatnonzero(is_multibyte), bounds)
    words = values.astype("<u4" if max_bytes <= 4 else "<u8")
    extra_bytes = np.zeros(len(values), np.uint8)
    for top_bit in range(7, 8 * max_bytes - 1, 8):
        # Adding the upper bits to themselves shifts them left by one, freeing the continuation bit.
        upper_bits = words >> top_bit
        extra_bytes += upper_bits > 0
        words += upper_bits << top_bit
    words |= _CONTINUATION_MASKS.astype(words.dtype).take(extra_bytes)
    starts = sizes_to_offsets(extra_bytes + 1)
    data = np.empty(starts[-1] + words.itemsize, np.uint8)
    # Each word overwrites the unused bytes of the previous word.
    _words_at_every_byte(data, words.dtype)[starts[:-1]] = words
    return Bytes(data, starts[bounds]).to_arrow()


def unpack(encoded: pa.Array) -> np.ndarray:
    """Decode all byte strings into one flat array of integers."""
    data = Bytes.of(encoded).data
    if data.max(initial=0) < 0x80:
        return data.astype(np.int64)
    if np.count_nonzero(data >= 0x80) < _MAX_MULTIBYTE_FRACTION * len(data):
        return _unpack_mostly_small(data)
    padded = np.pad(data, (1, 8))
    starts = np.flatnonzero(padded[:-8] < 0x80)
    sizes = np.diff(starts)
    word_type = np.dtype("<u4" if (max_bytes := int(sizes.max())) <= 4 else "<u8")
    words = _words_at_every_byte(padded[1:], word_type).take(starts[:-1])
    words &= (_LOW_BYTE_MASKS & ~_CONTINUATION_MASKS).astype(word_type).take(sizes)
    for top_bit in reversed(range(7, 8 * max_bytes - 1, 8)):
        words -= (words >> (top_bit + 1)) << top_bit
    return words.astype(np.int64)


def get_value_offsets(encoded: pa.Array) -> np.ndarray:
    """Return the offsets that delimit each byte string's values in the output of :func:`unpack`."""
    data, bounds = Bytes.of(encoded)
    return np.searchsorted(np.flatnonzero(data < 0x80), bounds)


def pack_floats(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode doubles as eight bytes each, grouped as in :func:`pack`."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    return Bytes(values.astype("<f8").view(np.uint8), 8 * bounds).to_arrow()


def unpack_floats(encoded: pa.Array) -> np.ndarray:
    """Decode all byte strings into one flat array of doubles."""
    return Bytes.of(encoded).data.copy().view("<f8")
