"""Tests for byte- and word-level substring deduplication and suffix arrays against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from mimicwatch.llm import bwt, queries, substring_dedup, suffix_dedup
from mimicwatch.llm.arrays import window_starts
from mimicwatch.llm.substring_dedup import remove_repeated_words
from mimicwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)


def generate_overlapping_texts(seed, count):
    """Generate texts from fragments of shared passages, periodic sequences and random prose."""
    rng = random.Random(seed)
    passages = [generate_prose(n, 40, vocabulary=6).split() for n in range(3)]
    passages += [["é"] * 400, ["a", "b"] * 9]

    def sample_fragment():
        passage = rng.choice([*passages, generate_prose(rng.random(), 9).split()])
        start = rng.randrange(len(passage))
        return rng.choice("  \n").join(
            passage[start : start + rng.randrange(len(passage))]
        )

    return [
        " ".join(sample_fragment() for _ in range(rng.randrange(4)))
        for _ in range(count)
    ]


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(plain.split_on_whitespace(text))


def expected_rows(rows, split, join, width, keep_first):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    sequences = [split(text) for _, text in distinct_rows]
    removed_positions = plain.repeated_positions(sequences, width, keep_first)
    results = {
        row: (
            row[0],
            len(units),
            plain.positions_to_spans(positions),
            join(plain.remove_positions(units, positions)),
        )
        for row, units, positions in zip(distinct_rows, sequences, removed_positions)
    }
    return to_sorted_tuples(results[row] for row in rows)


def actual_rows(df):
    rows = df.collect()
    return to_sorted_tuples(
        (*row[:2], list(map(tuple, row.spans)), row.kept) for row in rows
    )


def test_lcp_array_matches_common_prefixes_of_sorted_rotations():
    rng = random.Random(0)
    for _ in range(300):
        symbols = rng.choices(range(rng.choice([1, 2, 3, 200])), k=rng.randint(1, 40))
        symbols, limit = symbols * rng.randint(1, 4) + [256], rng.randint(1, 70)
        suffix_array = bwt.build_suffix_array(np.array(symbols), limit)
        rotations = [
            (symbols * (limit + 1))[start : start + limit] for start in suffix_array
        ]
        assert rotations == sorted(rotations)
        expected = [
            0,
            *(
                len(os.path.commonprefix(pair))
                for pair in zip(rotations, rotations[1:])
            ),
        ]
        assert (
            bwt.compute_lcp_array(np.array(symbols)[suffix_array - 1], limit).tolist()
            == expected
        )


@pytest.mark.parametrize("width", [1, 2, 7, 20])
@pytest.mark.parametrize(
    "matcher", ["suffixes", "seeds", "seeds with colliding hashes"]
)
def test_matchers_find_first_occurrence_of_each_window(matcher, width):
    module = suffix_dedup if matcher == "suffixes" else substring_dedup
    split = (
        suffix_dedup._to_byte_units
        if matcher == "suffixes"
        else substring_dedup._to_word_units
    )
    units = split(pa.array(generate_overlapping_texts(width, 30)))
    if "colliding" in matcher:
        units = units._replace(hashes=units.hashes % np.uint64(2))
    starts = window_starts(units.bounds, width)
    first_starts = {}
    windows = units.cut(starts, starts + width).to_pylist()
    expected = [
        first_starts.setdefault(window, start) for window, start in zip(windows, starts)
    ]
    assert module._earliest(units, width).tolist() == expected


def test_byte_dedup_job_matches_brute_force(spark, folder, texts):
    results = collect_by_id(queries.suffix_array_dedup(spark, folder))
    for doc_id, size, spans, kept_bytes in expected_rows(
        texts.items(), as_bytes, bytes, 100, True
    ):
        assert results[doc_id][1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            plain.digest(kept_bytes),
        )


def test_word_dedup_job_matches_brute_force(spark, folder, texts):
    results = collect_by_id(queries.substring_dedup(spark, folder))
    for doc_id, size, _, kept_text in expected_rows(
        texts.items(), as_words, " ".join, 35, False
    ):
        assert results[doc_id][1:] == (
            size,
            size - len(as_words(kept_text)),
            plain.digest(kept_text),
        )


@pytest.mark.parametrize("copies_per_shard", [2, 256], ids=["salted", "plain"])
def test_byte_dedup_is_independent_of_sharding(spark, copies_per_shard):
    rows = list(enumerate(generate_overlapping_texts(1, 150)))
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), 21, copies_per_shard
    )
    assert actual_rows(result_df) == expected_rows(rows, as_bytes, bytes, 21, True)


@pytest.mark.parametrize(
    "keep_first, copies_per_shard", [(False, 2), (True, 3), (False, 256)]
)
def test_word_dedup_is_independent_of_sharding(spark, keep_first, copies_per_shard):
    rows = list(enumerate(generate_overlapping_texts(2, 150)))
    result_df = remove_repeated_words(
        make_documents_df(spark, rows), 8, keep_first, copies_per_shard
    )
    assert actual_rows(result_df) == expected_rows(
        rows, as_words, " ".join, 8, keep_first
    )


def test_byte_dedup_handles_edge_cases_and_empty_input(odd, empty):
    expected = expected_rows(EDGE_CASE_ROWS, as_bytes, bytes, 100, True)
    assert (8, 70_000, [(1, 70_000)], b"x") in expected
    assert actual_rows(remove_repeated_bytes(odd)) == expected
    assert remove_repeated_bytes(empty).collect() == []


def test_word_dedup_handles_edge_cases_and_empty_input(odd, empty):
    expected = expected_rows(EDGE_CASE_ROWS, as_words, " ".join, 35, False)
    assert actual_rows(remove_repeated_words(odd)) == expected
    assert remove_repeated_words(empty).collect() == []
