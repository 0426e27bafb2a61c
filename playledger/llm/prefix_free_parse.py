"""Prefix-free parsing (Boucher et al., 2019): derive a text's suffix order from the order of its phrases.

A *trigger* is a window whose rolling hashes meet a condition, and a *phrase* runs from one trigger to the end
of the next. No trigger occurs in the interior of a phrase, so the phrase suffixes that contain the entire closing
trigger form a prefix-free set. Text suffixes are therefore ordered by their phrase suffixes, with ties broken
by the parse suffixes that follow. Each distinct phrase is sorted only once.

The condition is that the window's minimum hash is its first or last (a closed syncmer; Edgar, 2021). Unlike a
modulo test, this bounds the gap between triggers, so every string of ``length`` bytes contains a full trigger.
Suffixes with a common prefix of that length thus have the same first trigger, so the dictionary and the parse
can be partitioned by trigger and each partition sorted independently.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playledger.llm.arrays import (
    sizes_to_offsets,
    hash_rows,
    offsets_to_group_ids,
    concat_ranges,
    sliding_min,
)
from playledger.llm.batches import Bytes

HASHED_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _to_padded_matrix(strings: Bytes, width: int) -> np.ndarray:
    """Return the strings as rows of a zero-padded byte matrix."""
    rows = np.zeros((len(strings.bounds) - 1, width), np.uint8)
    rows[np.arange(width) < np.diff(strings.bounds)[:, None]] = strings.data
    return rows


def _as_keys(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range [start, stop), building a sparse table one level at a time."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    pending = np.arange(len(starts))
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[stops[pending] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        pending = pending[stops[pending] - starts[pending] >= width]
    return minima


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser whose suffix order is exact for the first ``length`` bytes."""

    length: int

    def __post_init__(self):
        if self.length <= HASHED_BYTES:
            raise ValueError(f"Strings must be longer than {HASHED_BYTES} bytes.")

    @property
    def trigger_bytes(self) -> int:
        """The largest width that guarantees a trigger in every ``length``-byte string. Wider triggers are rarer."""
        return (self.length + HASHED_BYTES + 1) // 2

    def triggers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each trigger. ``data`` must have at least ``length`` bytes."""
        # Reading eight bytes as one integer gives their base-256 rolling hash.
        rolling_hashes = np.ndarray(
            len(data) - HASHED_BYTES + 1, "<u8", data, strides=1
        )
        hashes = ((rolling_hashes * _HASH_MULTIPLIER) >> np.uint64(32)).astype(
            np.uint32
        )
        last_offset = self.trigger_bytes - HASHED_BYTES
        window_min = sliding_min(hashes, last_offset + 1)
        starts = np.flatnonzero(
            (window_min == hashes[:-last_offset]) | (window_min == hashes[last_offset:])
        )
        offsets = [*range(0, last_offset, HASHED_BYTES), last_offset]
        return starts, hash_rows(
            *(rolling_hashes[starts + offset] for offset in offsets)
        ).view(np.int64)

    def _dictionary_ranks(self, dictionary: Bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase suffix's rank in the dictionary suffix array, and per-phrase offsets into the ranks."""
        counts = np.diff(dictionary.bounds) - self.trigger_bytes + 1
        row_width = 2 * self.length
        starts = concat_ranges(np.arange(len(counts)) * row_width, counts)
        suffixes = sliding_window_view(
            _to_padded_matrix(dictionary, row_width).ravel(), self.length
        )[starts]
        return np.unique(_as_keys(suffixes), return_inverse=True)[1], sizes_to_offsets(
            counts
        )

    def _parse_ranks(self, continuations: Bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each continuation's rank in the parse suffix array, and the LCP in bytes of each rank with the next.

        Phrases are prefix-free, so phrase sequences sort in the same order as their bytes.
        """
        sizes = np.diff(continuations.bounds)
        rows = _to_padded_matrix(continuations, self.length - self.trigger_bytes + 1)
        order = np.lexsort((sizes, _as_keys(rows)))
        mismatches = rows[order[:-1]] != rows[order[1:]]
        mismatches[
            np.arange(len(mismatches)), np.minimum(sizes[order[:-1]], sizes[order[1:]])
        ] = True
        return np.argsort(order), mismatches.argmax(axis=1)

    def suffix_order(
        self, phrases: pa.Array, continuations: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of at least ``length`` bytes that start in the given phrase occurrences.

        Each phrase omits its first byte, where the last suffix of the previous phrase starts. Its *continuation*
        is the rest of the parse after it, up to the end of the last ``length``-byte string starting in the phrase.

        Returns the suffix array, with suffixes numbered in input order, and a mask of the entries whose first
        ``length`` bytes match those of the previous entry.
        """
        parse = phrases.dictionary_encode()
        continuation_bytes = Bytes.of(continuations)
        dictionary = Bytes.of(parse.dictionary)
        phrase_ids = parse.indices.to_numpy()
        dictionary_ranks, phrase_offsets = self._dictionary_ranks(dictionary)
        parse_ranks, parse_lcp = self._parse_ranks(continuation_bytes)

        phrase_sizes = np.diff(dictionary.bounds)[phrase_ids]
        counts = phrase_sizes + np.diff(continuation_bytes.bounds) - self.length + 1
        occurrence = offsets_to_group_ids(sizes_to_offsets(counts))
        offset = concat_ranges(np.zeros_like(counts), counts)
        major_key = dictionary_ranks[concat_ranges(phrase_offsets[phrase_ids], counts)]
        minor_key = parse_ranks[occurrence]
        order = np.argsort(major_key * len(parse_ranks) + minor_key)

        ties = np.flatnonzero(np.diff(major_key[order]) == 0)
        previous, current = order[ties], order[ties + 1]
        phrase_lcp = phrase_sizes[occurrence[current]] - offset[current]
        matches = np.zeros(len(order), bool)
        matches[ties + 1] = (
            phrase_lcp
            + _range_minima(parse_lcp, minor_key[previous], minor_key[current])
            >= self.length
        )
        return order, matches
