"""Compute a capped longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

The text is treated as cyclic, so its suffixes are its rotations. They only need to be sorted to the
depth of the cap: backward search is exact for every pattern up to that length (Petri et al.,
"Backwards Search in Context Bound Text Transformations", 2011).
"""

from __future__ import annotations

import numpy as np

from mimicwatch.llm.arrays import flag_run_starts, concat_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all rotations, sorted by at least their first ``depth`` symbols.

    Generalizes prefix doubling: each round sorts by the ranks of as many consecutive blocks as fit
    in one 64-bit key.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    ranks = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint64)[symbols]
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        blocks_per_key = max((64 - index_bits) // rank_bits, 2)
        keys = ranks
        for block in range(1, blocks_per_key):
            keys = keys << np.uint64(rank_bits) | np.roll(ranks, -block * sorted_depth)
        sorted_depth *= blocks_per_key
        if blocks_per_key * rank_bits + index_bits <= 64:
            # Sorting values with the index packed in is twice as fast as an argsort.
            packed = np.sort(
                keys << np.uint64(index_bits) | np.arange(size, dtype=np.uint64)
            )
            order = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
        else:
            order = np.argsort(keys)
        is_run_start = flag_run_starts(keys[order])
        if sorted_depth >= depth or is_run_start.all():
            return order
        ranks[order] = np.cumsum(is_run_start) - 1


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each BWT row with the previous row, capped at ``max_lcp``.

    Rows with a common prefix form an interval. Prepending a symbol to the prefix LF-maps the rows
    with that BWT symbol to a new interval. Its end, if not yet visited, separates two rows that
    match on all but the last symbol of the extended prefix. A breadth-first search therefore yields
    the values 0, 1, 2 and so on (Beller et al., "Computing the longest common prefix array based on
    the Burrows-Wheeler transform", 2013). The search stops at ``max_lcp``; unvisited rows share at
    least that many symbols.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    # For each row, the previous and next rows with the same BWT symbol.
    is_new_symbol = flag_run_starts(bwt[symbol_order])
    prev_occurrence, next_occurrence = np.empty((2, size), np.int32)
    prev_occurrence[symbol_order] = np.where(
        is_new_symbol, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # Intervals at the same level are disjoint, so sorting aligns each start with its end.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(starts):
            break
        lcp[ends] = length
    return lcp[:size]
