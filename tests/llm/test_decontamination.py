"""Tests for decontamination against a brute-force reference. Benchmark items are synthetic."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from mimicwatch.llm import decontamination, queries
from mimicwatch.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    to_sorted_tuples,
    generate_prose,
    uses_python_udf,
)

parametrize_join_strategy = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["in the scan", "by shuffles"]
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_job_matches_reference_without_python_udfs(spark, folder, texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(folder / "benchmark.parquet").to_pylist()
    ]
    result = queries.decontamination(spark, folder)
    actual = collect_by_id(result)
    for doc_id, (n_words, hit_positions, item_ids) in plain.contamination(
        texts, items, 10
    ).items():
        digest = plain.digest(",".join(sorted(map(str, item_ids))))
        assert actual[doc_id][1:] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert not uses_python_udf(result)


@parametrize_join_strategy
def test_handles_short_duplicate_and_overlapping_items(spark, broadcast_bytes):
    rng = random.Random(0)

    def random_text(num_words):
        words = rng.choices(
            "a A b É é 7 rare".split(), [9, 9, 9, 3, 3, 3, 1], k=num_words
        )
        return "".join(word + rng.choice(" _\n.") for word in words)

    texts = {doc_id: random_text(rng.randrange(30)) for doc_id in range(200)}
    items = [(item_id % 12, random_text(4 + item_id % 9)) for item_id in range(15)]
    items += [
        (20, "rare"),
        (21, "7 é"),
        (21, "7 é"),
        (None, "É É É"),
        (22, None),
        (23, "?"),
    ]
    config = MatchConfig(window_words=6, broadcast_bytes=broadcast_bytes)
    actual = find_contamination(
        make_documents_df(spark, texts.items()), make_benchmark_df(spark, items), config
    )
    expected = plain.contamination(texts, items, 6)
    assert {
        doc_id: row[1:] for doc_id, row in collect_by_id(actual).items()
    } == expected


@parametrize_join_strategy
def test_handles_long_document_with_many_matches(spark, broadcast_bytes):
    docs = make_documents_df(spark, [(1, "Ho hum. " * 100_000)])
    items = make_benchmark_df(spark, [(7, "ho")])
    (actual,) = find_contamination(
        docs, items, MatchConfig(broadcast_bytes=broadcast_bytes)
    ).collect()
    assert actual == (1, 200_000, list(range(0, 200_000, 2)), [7])


def test_tokenization_and_case_folding_are_consistent_for_ascii_and_unicode_text(spark):
    base_texts = [
        f"{character}Ab{character}cD{character}" for character in map(chr, range(129))
    ]
    edge_cases = ["É", "é", "\u212a", "K", "K é", "ab\u00a0cd", "ab😀cd", "", None]
    texts = dict(
        enumerate([*base_texts, *(f"{text} É" for text in base_texts), *edge_cases])
    )
    items = [(1, "aB Cd"), (2, "é"), (3, "k"), (4, "zabZcdz")]
    actual = find_contamination(
        make_documents_df(spark, texts.items()), make_benchmark_df(spark, items)
    )
    expected = plain.contamination(texts, items, 10)
    assert {
        doc_id: row[1:] for doc_id, row in collect_by_id(actual).items()
    } == expected


def test_word_count_does_not_rescan_corpus(spark, folder):
    files = queries.decontamination(spark, folder).inputFiles()
    assert files and not any("documents.parquet" in name for name in files)


@parametrize_join_strategy
@pytest.mark.parametrize(
    "short", [[], [(3, "a"), (4, "c d")]], ids=["one width", "three widths"]
)
def test_each_row_is_counted_once_with_matches_at_document_boundaries(
    spark, broadcast_bytes, short
):
    rows = [
        (1, "a b c d"),
        (None, "A b c"),
        (1, "d"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ] * 2
    items = [(1, "a b c"), (2, "a b c d"), *short]
    config = MatchConfig(broadcast_bytes=broadcast_bytes)
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    ).collect()
    expected = plain.contamination({row: row[1] for row in rows}, items, 10)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], *expected[row]) for row in rows
    )


def test_word_count_avoids_regexp_extract_all(spark, folder, capsys):
    with patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as materialize_spy:
        queries.decontamination(spark, folder).explain()
    materialize_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert "split(" in plan and "regexp_extract_all" not in plan


def test_lower_threshold_extends_prefix(spark):
    # The item has eight shingles: changing the first word breaks one, and the fifth breaks three.
    rows = [
        (1, "z x b c d e f g h i j"),
        (2, "a b c d x f g h i j"),
        (3, "b c d e f g h i j"),
    ]
    items = make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, rows), items, MatchConfig(percent=80)
        )
    )
    assert [actual[doc_id].hit_words for doc_id in (1, 2, 3)] == [
        list(range(1, 11)),
        [],
        [],
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark, odd, empty):
    items = [
        (1, generate_prose(1, 12)),
        (2, " ".join(generate_prose(4, 40_000).split()[-10:])),
    ]
    expected = plain.contamination({row: row[1] for row in EDGE_CASE_ROWS}, items, 10)
    actual = find_contamination(odd, make_benchmark_df(spark, items)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], *expected[row]) for row in EDGE_CASE_ROWS
    )

    clean_docs = drop_contaminated(odd, make_benchmark_df(spark, items))
    assert clean_docs.columns == odd.columns
    assert to_sorted_tuples(
        row[:2] for row in clean_docs.collect()
    ) == to_sorted_tuples(row for row in EDGE_CASE_ROWS if not expected[row][1])
    assert find_contamination(empty, make_benchmark_df(spark, items)).collect() == []
    assert drop_contaminated(odd, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
