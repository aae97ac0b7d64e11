"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array.

Segment ``i`` spans from ``bounds[i]`` up to, but not including, ``bounds[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert segment lengths to bounds, using a prefix sum that starts at zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits in one segment."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and every element that differs from its predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to segment bounds."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_run_start], running_max_end[run_bounds(is_run_start)[1:] - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    hashes = first.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(29)
    hashes += second.astype(np.uint64, copy=False)
    return hashes


def sliding_reduce(values: np.ndarray, width: int, reduce_fn=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to a hash, in log2(width) passes.

    ``reduce_fn`` receives the partial results of two subwindows, which may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


def to_list_array(bounds: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
