"""Prefix filtering with token combinations: signatures that any two similar sets must share.

Tokens are ordered from rare to frequent and assigned to frequency classes. Rare tokens are indexed
individually. A token of class ``k`` is indexed only in combinations of ``k``, which are far more
selective, and the prefix is extended to compensate (Wang et al., "Local Similarity Search for
Unstructured Text", 2016). To limit the number of combinations, each class is hash-partitioned into
as many groups as the set size allows, and only tokens in the same group are combined.

If two sets share no combination among the first ``n`` tokens of a group, then at least
``n - k + 1`` of those are missing from the other set. The prefix ends where these misses make the
threshold unreachable. Each signature carries its ``reach``, the set size minus the misses before
it. This is an upper bound on the overlap of two sets that have it as their first common signature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    combine,
    mix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
)


class Signatures(NamedTuple):
    """Signatures with their set and reach. ``indexed`` ones also serve the smaller set of a pair."""

    sets: np.ndarray
    values: np.ndarray
    reaches: np.ndarray
    indexed: np.ndarray


def compute_prefix_signatures(
    tokens: np.ndarray,
    bounds: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
    class_starts: Sequence[int],
) -> Signatures:
    """Compute the signatures of sets of hashed tokens for a Jaccard threshold of ``percent``.

    ``frequencies`` is the number of sets in the corpus that contain each token. ``class_starts``
    are the minimum frequencies at which tokens are combined in pairs, triples, and so on. The
    result is sorted by set and excludes tokens that occur in no other set.

    The number of groups depends on a set's tier, ``floor(log2(size))``. A pair is matched in the
    tier of its smaller set, so a set gets signatures for every tier in which it could be matched.
    """
    sizes = np.diff(bounds)
    min_overlap = -(-percent * sizes // 100)
    candidates = np.flatnonzero(
        (segment_sums(frequencies > 1, bounds) >= min_overlap) & (sizes > 0)
    )
    min_tier, max_tier = (
        np.log2(size[candidates]).astype(np.int64) for size in (min_overlap, sizes)
    )
    set_ids = np.repeat(candidates, max_tier - min_tier + 1)
    tiers = concat_ranges(min_tier, max_tier - min_tier + 1)

    # Replicate each set once per tier.
    replica_bounds = lengths_to_bounds(sizes[set_ids])
    replica = segment_ids(replica_bounds)
    token_indices = concat_ranges(bounds[set_ids], sizes[set_ids])
    tokens, frequencies = tokens[token_indices], frequencies[token_indices]
    # Each group can hold k - 1 common tokens without producing a common signature. The total over
    # all groups must stay below the minimum overlap.
    max_undetected = max(sum(range(len(class_starts) + 1)), 1)
    n_groups = ((-(-percent * (1 << tiers) // 100) - 1) // max_undetected)[replica]
    arity = 1 + np.searchsorted(class_starts, frequencies, "right") * (n_groups > 0)
    group = np.where(
        arity > 1,
        (tokens >> np.uint64(40)).view(np.int64) * n_groups >> 24,
        np.log2(frequencies).astype(np.int64),
    )
    order = np.lexsort(
        (tokens, (replica * (len(class_starts) + 2) + arity) << 32 | group)
    )
    tokens, frequencies, arity, group = (
        a[order] for a in (tokens, frequencies, arity, group)
    )

    group_bounds = run_bounds(flag_run_starts(replica, arity, group))
    group_start = np.repeat(group_bounds[:-1], np.diff(group_bounds))
    ends_combination = np.arange(len(tokens)) - group_start >= arity - 1
    misses = lengths_to_bounds(ends_combination)
    reach = sizes[set_ids][replica] - (
        misses[:-1] - misses[replica_bounds[:-1]][replica]
    )
    in_prefix = (
        ends_combination & (reach >= min_overlap[set_ids][replica]) & (frequencies > 1)
    )

    combinations = [
        _hash_combinations(
            tokens, np.flatnonzero(in_prefix & (arity == k)), group_start, k
        )
        for k in range(1, len(class_starts) + 2)
    ]
    last_pos, hashes = (np.concatenate(parts) for parts in zip(*combinations))
    order = np.argsort(last_pos, kind="stable")
    last_pos, hashes = last_pos[order], hashes[order]
    tier = tiers[replica[last_pos]]
    size = sizes[set_ids[replica[last_pos]]]
    indexed = (size >> tier == 1) & (
        (100 + percent) * reach[last_pos] >= 2 * percent * size
    )
    return Signatures(
        set_ids[replica[last_pos]],
        mix64(combine(tier, hashes)),
        reach[last_pos],
        indexed,
    )


def _hash_combinations(
    tokens: np.ndarray, last_pos: np.ndarray, group_start: np.ndarray, arity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash of each in-group ``arity``-combination ending at ``last_pos``."""
    hashes, first_pos = tokens[last_pos], last_pos
    for _ in range(arity - 1):
        n_choices = first_pos - group_start[first_pos]
        first_pos = concat_ranges(group_start[first_pos], n_choices)
        last_pos = np.repeat(last_pos, n_choices)
        hashes = combine(np.repeat(hashes, n_choices), tokens[first_pos])
    return last_pos, hashes
