"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and ``foreachBatch`` may deliver a batch twice. Each write
therefore goes to a new ``version=N`` directory and becomes visible only once a small commit file
references it. This needs no atomic directory rename, so it also works on object stores. Files are
never overwritten or deleted. A table supports one writer at a time; readers never block.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mimicwatch.operators.keys import semi_join, lookup_join
from mimicwatch.sources.files import Location
from mimicwatch.sources.scratch import ScratchSpace

NUM_BUCKETS = 16


@dataclass(frozen=True)
class Commit:
    """The state of a table after a write. The defaults describe a table with no commits."""

    version: int = -1
    # Oldest live version. Rows from earlier versions have been overwritten.
    oldest: int = 0
    # Oldest live version per partition, keyed by the partition value as a string.
    oldest_by_partition: dict[str, int] = field(default_factory=dict)
    # Versions whose writer was interrupted before committing.
    abandoned: list[int] = field(default_factory=list)
    # Commit metadata set by writers. Each key carries forward until a later commit updates it.
    notes: dict = field(default_factory=dict)

    def versions(self, after: int = -1) -> list[int]:
        """Return the live versions newer than ``after``."""
        versions = range(max(self.oldest, after + 1), self.version + 1)
        return sorted(set(versions).difference(self.abandoned))

    def replaced_since(self, version: int) -> bool:
        """Return whether the whole table has been overwritten since ``version``."""
        return self.oldest > max(version, 0)

    def partitions_replaced_since(self, version: int) -> list[str]:
        return [
            value
            for value, oldest in self.oldest_by_partition.items()
            if oldest > version
        ]


def format_partition_value(partition_col: str) -> Column:
    """Format a partition value as the string used in commit files."""
    return F.coalesce(F.col(partition_col).cast("string"), F.lit(str(None)))


class Table:
    """A versioned table with an explicit schema, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        # Store the writing stream's checkpoint with the table so that the two stay in sync.
        self.checkpoint = f"{path}/_checkpoint"
        self._schema = f"{schema}, version int"
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._partition_by = partition_by

    def head(self) -> Commit:
        """Return the latest commit.

        Versions are consecutive, so an exponential search finds it without a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        num_commits = bisect_left(
            range(bound), True, lo=bound // 2, hi=bound - 1, key=is_missing
        )
        return (
            Commit(**json.loads(self._commit_file(num_commits - 1).read_text()))
            if num_commits
            else Commit()
        )

    def read(self, as_of: Commit | None = None, after: int = -1) -> DataFrame:
        """Read the rows newer than version ``after``, as of a commit (the latest by default)."""
        commit = as_of or self.head()
        return self._rows(commit, commit.versions(after))

    def written_by(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        return self.read(commit, after=commit.version - 1)

    def initialise(self, df: DataFrame) -> None:
        """Seed the table with ``df``, unless it has already been written to."""
        if not self.head().versions():
            self.append(df)

    def append(self, df: DataFrame, replacing: Iterable = (), **notes) -> Commit:
        """Append rows, atomically overwriting the partitions listed in ``replacing``."""
        head = self._head_to_write()
        version = head.version + 1
        oldest = {
            **head.oldest_by_partition,
            **{str(value): version for value in replacing},
        }
        return self._write(
            df, replace(head, version=version, oldest_by_partition=oldest), notes
        )

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, according to the ``batch_id`` note."""
        committed_id = self.head().notes.get("batch_id", -1)
        if batch_id < committed_id:
            raise ValueError(
                f"{self.path} holds batch {committed_id}, but its stream is at {batch_id}"
            )
        return batch_id == committed_id

    def append_batch(self, df: DataFrame, batch_id: int) -> Commit:
        """Append a micro-batch idempotently, skipping it if it is already committed."""
        return (
            self.head()
            if self.holds_batch(batch_id)
            else self.append(df, batch_id=batch_id)
        )

    def replace(self, df: DataFrame, **notes) -> Commit:
        """Overwrite the table. Readers see the old rows until the new ones are committed."""
        head = self._head_to_write()
        version = head.version + 1
        return self._write(df, Commit(version, oldest=version, notes=head.notes), notes)

    def superseded_folders(self) -> list[str]:
        """List the directories that a retention policy may expire once no reader uses them."""
        head = self.head()
        superseded = set(range(head.version)).difference(self._needed_versions(head))
        return [self._folder(version) for version in sorted(superseded)]

    def _needed_versions(self, commit: Commit) -> Iterable[int]:
        return commit.versions()

    def _head_to_write(self) -> Commit:
        """Return the latest commit, first marking any uncommitted next version as abandoned."""
        head = self.head()
        version = head.version + 1
        if not Location(self.spark, self._folder(version)).exists():
            return head
        return self._publish(
            replace(head, version=version, abandoned=[*head.abandoned, version])
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:010}.json")

    def _write(self, df: DataFrame, commit: Commit, notes: dict) -> Commit:
        partition_cols = [self._partition_by] if self._partition_by else []
        df = df.select(self._columns)
        if partition_cols:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        df.write.parquet(self._folder(commit.version), partitionBy=partition_cols)
        return self._publish(replace(commit, notes={**commit.notes, **notes}))

    def _publish(self, commit: Commit) -> Commit:
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))
        return commit

    def _rows(self, commit: Commit, versions: Iterable[int]) -> DataFrame:
        paths = list(map(self._folder, sorted(set(versions))))
        if not paths:
            return (
                self.spark.createDataFrame([], self._schema)
                .limit(0)
                .select(self._columns)
            )
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if commit.oldest_by_partition:
            oldest = F.from_json(
                F.lit(json.dumps(commit.oldest_by_partition)), "map<string, int>"
            )
            min_version = F.try_element_at(
                oldest, format_partition_value(self._partition_by)
            )
            df = df.filter(F.col("version") >= F.coalesce(min_version, F.lit(0)))
        return df.select(self._columns)


class KeyedTable(Table):
    """A bucketed table with one row per key. An upsert rewrites only the affected buckets.

    ``bucket`` is an integer expression derived from the key columns. It defaults to a hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket: Column | None = None,
    ):
        super().__init__(spark, path, f"{schema}, bucket int", partition_by="bucket")
        self.keys = list(keys)
        self._bucket = (
            F.pmod(F.hash(*keys), F.lit(NUM_BUCKETS)) if bucket is None else bucket
        )

    def read(self, as_of: Commit | None = None) -> DataFrame:
        commit = as_of or self.head()
        return self._rows(commit, self._needed_versions(commit)).drop("bucket")

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``."""
        keys = lookup_df.select(*self.keys).distinct()
        return semi_join(
            self._read_buckets(self._buckets_of(lookup_df)), keys, self.keys
        ).drop("bucket")

    def initialise(self, df: DataFrame) -> None:
        if not self.head().versions():
            self.upsert(df)

    def upsert(self, df: DataFrame, **notes) -> Commit:
        """Insert new rows and replace existing rows with the same key. This is idempotent."""
        with ScratchSpace(self.spark, "upsert") as scratch:
            updates = scratch.keep(
                df.withColumn("bucket", self._bucket).select(self._columns)
            )
            buckets = self._buckets_of(updates)
            existing = self._read_buckets(buckets)
            unchanged = lookup_join(
                existing, updates.select(*self.keys), self.keys, "left_anti"
            )
            return self.append(unchanged.union(updates), replacing=buckets, **notes)

    def _needed_versions(self, commit: Commit) -> Iterable[int]:
        return commit.oldest_by_partition.values()

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._bucket)).first()[0]

    def _read_buckets(self, buckets: list[int]) -> DataFrame:
        head = self.head()
        versions = {head.oldest_by_partition.get(str(bucket)) for bucket in buckets} - {
            None
        }
        return self._rows(head, versions).filter(F.col("bucket").isin(buckets))
