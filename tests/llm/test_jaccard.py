"""Tests for the Jaccard similarity join and prefix signatures against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from mimicwatch.llm import queries, set_join
from mimicwatch.llm.arrays import lengths_to_bounds, mix64
from mimicwatch.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from mimicwatch.llm.prefixes import compute_prefix_signatures
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
)


def generate_edited_sequences(rng, count, vocab_size):
    """Generate long chains of near duplicates by applying a few edits to earlier sequences."""
    sequences = [
        rng.choices(range(vocab_size), k=size) for size in (1, 2, 9, 17, 33, 66, 70)
    ]
    while len(sequences) < count:
        tokens = list(rng.choice(sequences))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(tokens) + 1)
            tokens[pos : pos + rng.randrange(2)] = rng.choices(
                range(vocab_size), k=pos % 2
            )
        sequences.append(tokens)
    return sequences


def generate_edited_texts(count):
    sequences = generate_edited_sequences(random.Random(1), count, 150)
    return {
        n: " ".join(f"w{token}" for token in tokens)
        for n, tokens in enumerate(sequences)
    }


def collect_groups(df):
    return {doc_id: row[1:] for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize("class_starts", [(), (2,), (2, 2), (10, 40), (5, 20, 50)])
@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_indexed_signature_with_sufficient_overlap_bound(
    percent, class_starts
):
    sets = [
        set(sequence)
        for sequence in generate_edited_sequences(random.Random(percent), 120, 200)
    ]
    counts = Counter(token for tokens in sets for token in tokens)
    flat_tokens = [token for tokens in sets for token in tokens]
    signatures = compute_prefix_signatures(
        mix64(np.array(flat_tokens, np.uint64) + 1),
        lengths_to_bounds([len(tokens) for tokens in sets]),
        np.array([counts[token] for token in flat_tokens]),
        percent,
        class_starts,
    )
    by_set = defaultdict(dict)
    for set_id, signature, max_overlap, indexed in zip(
        *(column.tolist() for column in signatures)
    ):
        by_set[set_id][signature] = max_overlap, indexed
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * len(sets[a] | sets[b]):
            shared = (
                zip(by_set[a][signature], by_set[b][signature])
                for signature in by_set[a].keys() & by_set[b]
            )
            assert any(
                min(max_overlaps) >= overlap and any(indexed)
                for max_overlaps, indexed in shared
            )


def test_job_matches_brute_force(spark, folder, texts):
    expected = plain.near_duplicate_groups(texts, 3, 90)
    assert collect_groups(queries.jaccard_join(spark, folder)) == expected


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 90, (4, 30)), SimilarityConfig(2, 80, (2, 20))]
)
@pytest.mark.parametrize("pairs_per_round", [0, set_join.PAIRS_PER_ROUND])
def test_transitive_groups_match_brute_force(
    spark, monkeypatch, similarity, pairs_per_round
):
    monkeypatch.setattr(set_join, "PAIRS_PER_ROUND", pairs_per_round)
    texts = generate_edited_texts(400)
    expected = plain.near_duplicate_groups(texts, similarity.words, similarity.percent)
    assert 20 < len({group for _, group in expected.values()}) < 300
    assert (
        collect_groups(
            find_near_duplicate_groups(
                make_documents_df(spark, texts.items()), similarity
            )
        )
        == expected
    )


def test_handles_large_duplicate_groups_short_texts_and_threshold_boundary(spark):
    base_text = generate_prose(1, 100)
    words = generate_prose(2, 14).split()
    rows = [(n, base_text if n % 2 else f"{base_text} w{n}") for n in range(100, 3_100)]
    # Document 1 has ten shingles. Document 2 shares exactly eight, which meets the threshold;
    # document 3 shares too few with either.
    rows += [
        (1, " ".join(words)),
        (2, " ".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
    ]
    rows += [(4, "Two\twords"), (5, "two words"), (6, "words two"), (7, "É"), (8, "é")]
    groups = collect_groups(find_near_duplicate_groups(make_documents_df(spark, rows)))
    assert [groups[n][1] for n in range(1, 9)] == [1, 1, 3, 4, 4, 6, 7, 8]
    assert {groups[n][1] for n in range(100, 3_100)} == {100}


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = generate_edited_texts(200)
    first_ids = {}
    expected = []
    for doc_id, text in texts.items():
        shingles = frozenset(plain.shingle_set(text, 2))
        if shingles and first_ids.setdefault(shingles, doc_id) != doc_id:
            expected.append((first_ids[shingles], doc_id, 1.0))
    for a, b in combinations(first_ids, 2):
        if 100 * len(a & b) >= 80 * len(a | b):
            expected.append((first_ids[a], first_ids[b], len(a & b) / len(a | b)))
    pairs_df = find_similar_pairs(
        make_documents_df(spark, texts.items()), SimilarityConfig(2, 80, (4, 20))
    )
    assert to_sorted_tuples(pairs_df.collect()) == to_sorted_tuples(expected)


def test_prunes_candidate_pairs_between_large_groups_just_below_threshold(
    spark, monkeypatch
):
    # Three clusters share 86 of their 94 base words. Half of each cluster's documents have too
    # many unique words to match their own cluster's base text.
    def make_text(doc_id):
        unique_words = [f"own{doc_id}x{n}" for n in range(1 if doc_id % 2 else 10)]
        cluster_words = [f"family{doc_id % 3}x{n}" for n in range(8)]
        return " ".join([*(f"w{n}" for n in range(86)), *cluster_words, *unique_words])

    def spy_on_measure(pairs, sets, measure=set_join._measured):
        pair_counts.append(pairs.select("node", "other_node").distinct().count())
        return measure(pairs, sets)

    pair_counts, doc_ids = [], range(6_000)
    monkeypatch.setattr(set_join, "_measured", spy_on_measure)
    docs_df = make_documents_df(
        spark, ((doc_id, make_text(doc_id)) for doc_id in doc_ids)
    )
    groups = collect_groups(
        find_near_duplicate_groups(docs_df, SimilarityConfig(1, 90))
    )
    assert [groups[n][1] for n in doc_ids] == [n % 6 if n % 2 else n for n in doc_ids]
    assert sum(pair_counts) < 20 * len(doc_ids)


def test_handles_edge_cases_and_empty_input(odd, empty):
    expected = [
        (
            doc_id,
            len(plain.shingle_set(text, 5)),
            5 if text and doc_id is None else doc_id,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        find_near_duplicate_groups(odd).collect()
    ) == to_sorted_tuples(expected)
    assert find_near_duplicate_groups(empty).collect() == []
    assert find_similar_pairs(odd).collect() == [(5, None, 1.0)]
    assert find_similar_pairs(empty).collect() == []


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    expected = set(EDGE_CASE_ROWS) - {(None, generate_prose(3, 60))}
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)
