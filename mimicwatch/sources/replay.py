"""Replay a captured table through a streaming job to rebuild its state or test a change.

The data is split into several deliveries. After each one, the job starts, processes all available
input and stops, so every delivery after the first is handled by a resumed job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mimicwatch.functions.times import MINUTE, period_number
from mimicwatch.sources import landing
from mimicwatch.sources.scratch import ScratchSpace, materialize, materialize_small

NUM_DELIVERIES = 2


def split_by_time(
    df: DataFrame,
    time_col: str,
    period_seconds: int = MINUTE,
    num_splits: int = NUM_DELIVERIES,
) -> list[DataFrame]:
    """Split rows into equal ranges of ``time_col``, aligned to ``period_seconds`` boundaries."""
    bounds = df.agg(
        period_number(F.min(time_col), period_seconds),
        period_number(F.max(time_col), period_seconds),
    )
    first, last = (bound or 0 for bound in bounds.first())
    boundaries = [
        first + (last + 1 - first) * i // num_splits for i in range(num_splits + 1)
    ]
    period = period_number(F.col(time_col), period_seconds)
    return [
        df.filter(period.between(start, end - 1))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def split_by_index(
    entries: DataFrame, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split log entries so that each split holds the next index range of every log."""
    min_index = F.min("entry_index")
    max_index = F.max("entry_index")
    ranges = entries.groupBy("log_url").agg(
        min_index.alias("low"), (max_index - min_index).alias("width")
    )
    joined_df = entries.join(materialize_small(ranges), "log_url")
    split_id = F.expr(f"(entry_index - low) div (width div {num_splits} + 1)")
    return [
        joined_df.filter(split_id == i).select(entries.columns)
        for i in range(num_splits)
    ]


class Replay:
    """A file stream over the deliveries written so far, backed by its own scratch directory."""

    def __init__(self, deliveries: list[DataFrame]):
        self.deliveries = deliveries
        self._spark = deliveries[0].sparkSession
        self._scratch = ScratchSpace(self._spark, "replay")
        self.folder = self._scratch.path

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self.deliveries[0].schema).parquet(
            self.folder
        )

    def deliver(self, index: int) -> None:
        self.deliveries[index].write.parquet(self.folder, mode="append")

    def purge(self) -> None:
        """Delete any remaining delivered files."""
        self._scratch.remove()


class LandingReplay(Replay):
    """Replays captured landing lines as their original gzip files.

    The files are copies owned by this replay. With ``clean_source``, each is deleted once loaded.
    """

    def __init__(self, deliveries: list[DataFrame], clean_source: bool = True):
        super().__init__(deliveries)
        self._purging = clean_source
        files = reduce(DataFrame.union, deliveries).select("file_name", "landed_at")
        self._upload_times = materialize(files.distinct())

    def stream(self) -> DataFrame:
        """Stream the lines with their original ``landed_at`` timestamps."""
        cleanup_mode = "delete" if self._purging else "off"
        lines = landing.stream_lines(self._spark, self.folder, cleanSource=cleanup_mode)
        return lines.drop("landed_at").join(self._upload_times, "file_name")

    def deliver(self, index: int) -> None:
        landing.restore_files(self.deliveries[index], self.folder)

    def purge(self) -> None:
        """Delete the last batch's files, unless cleanup is off or Spark skipped a hidden file."""
        if self._purging and not landing.list_hidden_files(self._spark, self.folder):
            super().purge()


def run_replays(run_job: Callable[[], StreamingQuery | None], *replays: Replay) -> None:
    """Write the deliveries in order, calling ``run_job`` after each and awaiting its query, if any.

    Remaining delivered files are purged at the end, once all their rows have been stored.
    """
    for index in range(len(replays[0].deliveries)):
        for replay in replays:
            replay.deliver(index)
        if query := run_job():
            query.awaitTermination()
    for replay in replays:
        replay.purge()
