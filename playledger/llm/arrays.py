"""NumPy helpers for ragged arrays, stored as flat values with ``offsets`` marking the group boundaries."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum(out=offsets)


def offsets_to_group_ids(offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last element, is below ``limit``."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a well-mixed unsigned 64-bit hash for each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64) + _GOLDEN
        hashes *= _MIX_1
        hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX_2
    return hashes ^ (hashes >> np.uint64(32))


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
