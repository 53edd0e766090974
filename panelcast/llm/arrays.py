"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Odd multipliers from the SplitMix64 generator.
_HASH_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_FINAL_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: the first index and every index where any column changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def slice_by_size(sizes: np.ndarray | list[int], target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices. A slice may exceed ``target_size``, but by less than its last row's size."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def distinct_per_row(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row's values. ``row_ids`` gives each value's row; equal ids must be contiguous."""
    values = values.copy()
    for start, end in pairwise([*run_starts(row_ids).tolist(), len(row_ids)]):
        values[start:end].sort()
    unique_indices = run_starts(row_ids, values)
    return row_ids[unique_indices], values[unique_indices]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = left * _HASH_MIX_MULTIPLIER
    mixed ^= mixed >> 32
    mixed += right
    mixed *= _HASH_FINAL_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes
