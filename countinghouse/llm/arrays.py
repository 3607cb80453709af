"""NumPy helpers for ragged arrays, stored as contiguous segments of one flat array.

``offsets`` holds the start index of each segment, followed by the end index of the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis using a 64-bit dtype. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def stretches(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, for chaining hashes."""
    mixed = hashes * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed
