"""Remove long word sequences that occur more than once in the corpus, using seed-and-extend.

``passages`` joins documents on their winnowed anchors and collects the text around shared ones.
Each occurrence of an anchor is then a seed. It is paired only with the first seed of its anchor,
avoiding an all-pairs comparison, and the match is extended word by word in both directions. Matches
that reach the minimum length are duplicates, and overlapping ones are merged into maximal spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    mix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    window_starts,
)
from mimicwatch.llm.passages import (
    COPIES_PER_SHARD,
    RepeatSearch,
    TokenizedTexts,
    anchor_length,
)
from mimicwatch.llm.texts import from_utf8_buffer, split_words

_BYTES_PER_WORD = 6
_DEDUP_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "kept": pa.binary()})


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    keep_first: bool = False,
    copies_per_shard: int = COPIES_PER_SHARD,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs elsewhere in the corpus.

    Words are split on ASCII whitespace and compared exactly. The other occurrence may be in the
    same document and may overlap. With ``keep_first``, the occurrence with the smallest id is kept.

    Returns each row's ``doc_id``, ``n_words``, the maximal removed ``spans`` of words as ``start``
    and exclusive ``end``, and the ``kept`` words joined by single spaces. Nothing is removed from
    null, empty or short texts. ``copies_per_shard`` affects only how the work is partitioned.
    """
    search = RepeatSearch(
        _to_word_units,
        _earliest,
        min_words,
        _BYTES_PER_WORD,
        keep_first,
        copies_per_shard,
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, "n_words long, kept binary")
    remainder = remove_spans_udf(F.col("text").cast("binary"), "spans")
    deduped = search.spans(docs).withColumn("rest", remainder)
    return deduped.selectExpr(
        "doc_id", "rest.n_words", "spans", "string(rest.kept) AS kept"
    )


def _to_word_units(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into units of one word followed by one space."""
    words = split_words(texts)
    offsets = lengths_to_bounds(words.ends - words.starts + 1)
    data = np.append(words.data, np.uint8(0))[
        concat_ranges(words.starts, np.diff(offsets))
    ]
    data[offsets[1:] - 1] = ord(" ")
    return TokenizedTexts(words.hashes(), words.bounds, data, offsets)


def _earliest(units: TokenizedTexts, width: int) -> np.ndarray:
    """Return the position of the earliest occurrence of each window of ``width`` words.

    The first pass matches on winnowed seeds. Windows that differ from the one at their seed's first
    occurrence can still equal each other, so they are retried with the whole window as the seed.
    One more pass resolves them, unless hashes collide.
    """
    words = (
        from_utf8_buffer(units.data, units.offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = window_starts(units.bounds, width)
    is_start = np.zeros(len(words), bool)
    is_start[starts] = True
    earliest = np.arange(len(words))

    pending = starts
    seed_length = anchor_length(width)
    while len(pending):
        hashes = mix64(sliding_reduce(units.hashes, seed_length))
        anchors = _winnow(hashes, width - seed_length + 1)[pending]
        seed_bounds = run_bounds(flag_run_starts(anchors))
        seeds = anchors[seed_bounds[:-1]]
        seed_ids = segment_ids(seed_bounds)
        first_seeds = seeds[_first_occurrence_indices(hashes[seeds])]
        match_starts = seeds - _count_matching_words(
            words, seeds - 1, first_seeds - 1, -1, width - seed_length
        )
        match_ends = seeds + _count_matching_words(words, seeds, first_seeds, 1, width)

        in_match = (pending >= match_starts[seed_ids]) & (
            pending + width <= match_ends[seed_ids]
        )
        candidates = np.where(in_match, pending + (first_seeds - seeds)[seed_ids], 0)
        matched = in_match & is_start[candidates]
        earliest[pending[matched]] = candidates[matched]
        pending, seed_length = pending[~matched], width
    return earliest[starts]


def _winnow(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``choices`` hashes."""

    def argmin_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(hashes[right] < hashes[left], right, left)

    return sliding_reduce(np.arange(len(hashes)), choices, argmin_pair)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    group_bounds = run_bounds(flag_run_starts(values[order]))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[group_bounds[:-1]], np.diff(group_bounds))
    return first_indices


def _count_matching_words(
    words: np.ndarray,
    query_starts: np.ndarray,
    ref_starts: np.ndarray,
    direction: int,
    max_words: int,
) -> np.ndarray:
    """Count consecutive matching words from each position pair, up to ``max_words`` in one direction."""
    match_lengths = np.zeros(len(query_starts), np.int64)
    active = np.arange(len(query_starts))
    for step in range(max_words):
        query_pos = query_starts[active] + direction * step
        ref_pos = ref_starts[active] + direction * step
        is_match = words.take(query_pos, mode="clip") == words.take(
            ref_pos, mode="clip"
        )
        active = active[is_match & (ref_pos >= 0) & (query_pos < len(words))]
        match_lengths[active] += 1
    return match_lengths


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, removed_spans: list[dict]) -> tuple[int, bytes]:
        words = text.split()
        starts = [0, *(span["end"] for span in removed_spans)]
        ends = [*(span["start"] for span in removed_spans), len(words)]
        segments = (words[start:end] for start, end in zip(starts, ends) if start < end)
        return len(words), b" ".join(map(b" ".join, segments))

    return pa.array(
        (remove_from_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)),
        _DEDUP_RESULT_TYPE,
    )
