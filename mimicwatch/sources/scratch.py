"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from mimicwatch.sources.files import ManagedFolder

MAX_INLINE_ROWS = 10_000


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


class ScratchSpace(ManagedFolder):
    """A temporary directory, deleted when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        super().__init__(spark, _shared_root(spark), f"mimicwatch-{prefix}")
        self.remove_on_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows by writing them to Parquet and reading them back.

        This truncates the lineage and lets the data survive executor loss. It also gives the
        planner accurate size statistics, so later joins broadcast the data only if it is small.
        """
        path = f"{self.path}/{next(self._numbers)}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_counting(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize the rows and return them with a count of those matching any ``condition``."""
        # An ``Observation`` would avoid this small job, but in Spark 4.1 it leaves the session
        # unserializable, which breaks any ML model fitted in it afterwards.
        df = self.keep(rows)
        return df, (df if condition is None else df.filter(condition)).count()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once so that it can be reused; see ``ScratchSpace.keep``."""
    return ScratchSpace(rows.sparkSession).keep(rows)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, such as one row per log.

    Up to ``MAX_INLINE_ROWS`` rows are inlined into the query plan, which avoids writing and
    scanning a file. Larger results fall back to ``materialize``.
    """
    arrow_table = rows.limit(MAX_INLINE_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_INLINE_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema).coalesce(1)
