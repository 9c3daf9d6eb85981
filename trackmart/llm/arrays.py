"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

import numpy as np

# Odd multipliers: the 64-bit golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each `width`-byte sliding window in O(log width) passes. Requires at least one window."""
    current_width = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(
            len(data) - current_width + 1, f"<u{current_width}", data, strides=(1,)
        )
        * GOLDEN_RATIO_64
    )
    hashes ^= hashes >> 32
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * _MIX_MULTIPLIERS[0] + hashes[step:] * _MIX_MULTIPLIERS[1]
        )
        hashes ^= hashes >> 29
        current_width += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each flattened element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to start offsets, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def records(**columns: np.ndarray) -> np.ndarray:
    """Pack equal-length columns into a NumPy structured array."""
    packed = np.empty(
        len(next(iter(columns.values()))),
        [(name, column.dtype) for name, column in columns.items()],
    )
    for name, column in columns.items():
        packed[name] = column
    return packed
