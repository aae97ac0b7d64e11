"""Tests for versioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from mimicwatch.sources.files import Location
from mimicwatch.sources.scratch import MAX_INLINE_ROWS, ScratchSpace, materialize_small
from mimicwatch.sources.store import KeyedTable, Table
from tests.support.failures import stop_at

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def values(df):
    return sorted(row.value for row in df.collect())


def test_unwritten_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)


def test_append_batch_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 4):
        table.append_batch(rows(("a", batch_id)), batch_id)
        assert table.head().version == batch_id
    assert values(table.read()) == [0, 1, 2, 3, 4]
    assert values(table.read(after=2)) == [3, 4]
    with pytest.raises(ValueError, match="holds batch 4"):
        table.append_batch(rows(("a", 0)), 0)


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="key")
    table.append(rows(("a", 1)))
    with stop_at(Location, "create_text"):
        table.replace(rows(("b", 2)))
    assert values(table.read()) == [1]
    table.append(rows(("c", 3)))
    assert values(table.read()) == [1, 3]


def test_interrupted_first_write_leaves_table_uninitialised(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for value in (1, 2):
        with stop_at(Table, "_publish", when=lambda table, commit: commit.versions()):
            table.initialise(rows(("a", value)))
    for value in (3, 4):
        table.initialise(rows(("a", value)))
    assert values(table.read()) == [3]


def test_partition_overwrite_preserves_other_partitions_and_snapshots(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="key")
    first_commit = table.append(rows(("a", 1), ("b", 2), ("c", 3), (None, 4)))
    second_commit = table.append(rows(("a", 5)), replacing=["a", "b", None])
    table.append(rows(("b", 6)))
    assert values(table.read()) == [3, 5, 6]
    assert values(table.read(first_commit)) == [1, 2, 3, 4]
    assert table.head().partitions_replaced_since(second_commit.version) == []
    assert table.head().partitions_replaced_since(first_commit.version) == [
        "a",
        "b",
        "None",
    ]


def test_upsert_keeps_latest_row_and_rewrites_only_affected_bucket(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(
        rows(*[(str(n), n) for n in range(100, 260)], (None, -1)), origin="first"
    )
    for value in range(2):
        commit = table.upsert(rows((None, value)))
    assert values(table.read()) == [1, *range(100, 260)]
    assert spark.read.parquet(f"{tmp_path}/version={commit.version}").count() < 25
    assert table.head().notes == {"origin": "first"}
    assert table.superseded_folders() == [f"{tmp_path}/version=1"]
    assert Path(tmp_path, "version=1").exists()


def test_move_folder_resumes_partial_move(spark, tmp_path):
    for name in ("from/a", "from/b", "to/a"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    Location(spark, str(tmp_path / "from")).move_folder(str(tmp_path / "to"))
    assert sorted(path.name for path in (tmp_path / "to").iterdir()) == ["a", "b"]


def test_materialize_small_writes_files_above_inline_limit(spark):
    inline_df, spilled_df = (
        materialize_small(spark.range(MAX_INLINE_ROWS + extra)) for extra in (0, 2)
    )
    assert (inline_df.inputFiles(), inline_df.count()) == ([], MAX_INLINE_ROWS)
    assert spilled_df.inputFiles() and spilled_df.count() == MAX_INLINE_ROWS + 2


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_subdirectory(
    spark, rows
):
    with ScratchSpace(spark) as scratch:
        assert values(scratch.keep(rows(("a", 1)))) == [1]
    assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir", ""))
    assert not Location(spark, scratch.path).exists()
    assert Location(spark, scratch.path.rpartition("/")[0]).exists()


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ScratchSpace(SimpleNamespace(conf={}, sparkContext=spark_context))
