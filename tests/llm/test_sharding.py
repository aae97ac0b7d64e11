"""Tests for Hilbert sharding: curve indexing, shard invariants and file pruning."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from mimicwatch.llm import queries
from mimicwatch.llm.sharding import (
    compute_file_stats,
    assign_hilbert_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.corpus import collect_by_id, to_sorted_tuples, uses_python_udf


def validate_and_group_shards(rows):
    """Group rows by shard, asserting that slots are contiguous and ordered by Hilbert index."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(a.curve <= b.curve for a, b in pairwise(sum(shards.values(), [])))
    return shards


@pytest.mark.parametrize(
    "axes, bits", [("x", 3), ("xy", 1), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = [
        (*cell, list(cell)) for cell in product(range(1 << bits), repeat=len(axes))
    ]
    indexed_df = with_hilbert_index(
        spark.createDataFrame(cells, [*axes, "cell"]), axes, bits
    )
    path = sorted(indexed_df.collect(), key=lambda row: row.curve)
    assert [row.curve for row in path] == list(range(len(cells)))
    assert {
        sum(abs(p - q) for p, q in zip(a.cell, b.cell)) for a, b in pairwise(path)
    } == {1}


def test_job_creates_equal_sized_shards_without_python_udfs(spark, folder, texts):
    result_df = queries.hilbert_sharding(spark, folder)
    rows_by_id = collect_by_id(result_df)
    assert {doc_id: row[1:4] for doc_id, row in rows_by_id.items()} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    }
    assert [
        len(rows) for rows in validate_and_group_shards(rows_by_id.values()).values()
    ] == [len(texts) // 8] * 8
    assert not uses_python_udf(result_df)


def test_shard_sizes_are_balanced_despite_skew(spark):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, string(id), NULL) AS source",
        "id % 50 + 1 AS size",
    )
    shards = validate_and_group_shards(
        assign_hilbert_shards(df, ["source"], 7, size="size").collect()
    )
    sizes = [sum(row.row.size for row in shard_rows) for shard_rows in shards.values()]
    assert len(sizes) == 7 and all(abs(size - sum(sizes) / 7) <= 50 for size in sizes)


def test_written_files_can_be_pruned_by_either_dimension(spark, tmp_path):
    df = spark.range(4_096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "id div 64 AS y"
    )
    write_shards(
        assign_hilbert_shards(df, ["x", "y"], 4),
        str(tmp_path / "out"),
        rows_per_file=256,
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_sorted_tuples(
        written_df.select(df.columns).collect()
    ) == to_sorted_tuples(df.collect())
    file_stats = compute_file_stats(written_df, ["x", "y"]).collect()
    for column, value in (("x", 1e9), ("y", 40)):
        assert (
            sum(f[column].min <= value <= f[column].max for f in file_stats)
            <= len(file_stats) / 3
        )


@pytest.mark.parametrize(
    "value",
    [
        "double('nan') * nullif(id % 2, 0)",
        "timestamp_seconds(-id)",
        "binary('é' || id)",
    ],
)
def test_single_dimension_of_any_type_follows_sort_order_across_uneven_shards(
    spark, value
):
    df = spark.range(101).selectExpr("id AS doc_id", f"{value} AS x")
    shards = validate_and_group_shards(assign_hilbert_shards(df, ["x"], 3).collect())
    assert [len(shard_rows) for shard_rows in shards.values()] == [34, 34, 33]
    expected = [row.doc_id for row in df.orderBy("x", "doc_id").collect()]
    assert [row.row.doc_id for row in sum(shards.values(), [])] == expected


def test_handles_edge_cases_and_empty_input(odd, empty):
    dimensions = ["doc_id", F.length("text"), F.lit(None).cast("string")]
    sharded_rows = assign_hilbert_shards(odd, dimensions, 20, bits=3).collect()
    assert to_sorted_tuples(row.row for row in sharded_rows) == to_sorted_tuples(
        odd.collect()
    )
    assert {len(rows) for rows in validate_and_group_shards(sharded_rows).values()} == {
        1
    }
    assert assign_hilbert_shards(empty, dimensions, 8, bits=3).collect() == []
