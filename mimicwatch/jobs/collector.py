"""Collector cycles: read each log from its cursor, write the output, then advance the cursor."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.decode import ENTRY_COLUMNS, ENTRY_KEY, with_prefilter_flag
from mimicwatch.operators.logs import (
    build_cycle_report,
    moved_cursors,
    plan_ranges,
    with_next_index,
    filter_to_ranges,
)
from mimicwatch.operators.messages import MESSAGE_COLUMNS
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.settings import Polling
from mimicwatch.sources.files import Location, generate_unique_name
from mimicwatch.sources.landing import write_message_batches
from mimicwatch.sources.scratch import ScratchSpace, materialize_small
from mimicwatch.sources.warehouse import Warehouse

# Maps planned ranges to the entries fetched for them. The result must be stable on re-evaluation.
# A failing log returns partial or no results, which holds back only its own cursor.
EntrySource = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class CollectionResult(NamedTuple):
    """A run's ``build_cycle_report`` output, and whether any log hit its limit in the last cycle."""

    report: DataFrame
    more_waiting: bool


class LogReader(ABC):
    """Base class for ingesting entries from the monitored logs with exactly-once delivery.

    Output is staged in a hidden directory and published only after the cursors are committed.
    A crash before the commit retries the unpublished cycle; after it, the next run publishes it.
    """

    def __init__(self, warehouse: Warehouse, output_dir: str, polling: Polling):
        self.warehouse = warehouse
        self.polling = polling
        self._folder = output_dir
        self._hidden = f"{output_dir}/_pending"

    @abstractmethod
    def _screen(self, entries: DataFrame) -> DataFrame:
        """Return each entry's key, a ``kept`` flag, and the columns that ``_write`` needs."""

    @abstractmethod
    def _write(self, kept_df: DataFrame, output_dir: str, batch_id: str) -> None:
        """Write the rows to ``output_dir/batch=<batch_id>``, or nothing if there are none."""

    def run(
        self, logs: DataFrame, source: EntrySource, cycles: int = 1
    ) -> CollectionResult:
        """Read ``logs``, which must include ``tree_size``, for one or more cycles in one batch."""
        cursors = self.warehouse.cursors
        checkpoint = cursors.head()
        self._reveal(checkpoint.notes.get("batch"))

        batch_id = generate_unique_name()
        ranges = materialize_small(
            plan_ranges(logs, cursors.read(checkpoint), self.polling, cycles)
        )
        entries = source(ranges)
        progress = materialize_small(with_next_index(ranges, entries))
        contiguous_df = filter_to_ranges(entries, progress, end="next_index")
        with ScratchSpace(self.warehouse.spark, "cycle") as scratch:
            flagged_df = scratch.keep(self._screen(contiguous_df).distinct())
            report = materialize_small(
                build_cycle_report(flagged_df, progress, self.polling)
            )
            self._write(flagged_df.filter("kept"), self._hidden, batch_id)
        cursors.replace(
            moved_cursors(cursors.read(checkpoint), progress), batch=batch_id
        )
        self._reveal(batch_id)

        totals = (
            report.groupBy("cycle")
            .agg(F.sum("seen"), F.sum("kept"), F.max("seen"))
            .collect()
        )
        has_backlog = False
        for cycle, seen_count, kept_count, max_seen in sorted(totals):
            logger.info(
                "%s, cycle %d: %d entries seen, %d kept",
                batch_id,
                cycle,
                seen_count,
                kept_count,
            )
            has_backlog = (
                cycle == cycles - 1 and max_seen == self.polling.entries_per_cycle
            )
        return CollectionResult(report, has_backlog)

    def _reveal(self, batch_id: str | None) -> None:
        staged_dir = Location(self.warehouse.spark, f"{self._hidden}/batch={batch_id}")
        if batch_id and staged_dir.exists():
            staged_dir.move_folder(f"{self._folder}/batch={batch_id}")


class Collector(LogReader):
    """Writes certificates that pass the prefilter to the landing directory."""

    def __init__(
        self, warehouse: Warehouse, watchlist: Watchlist, polling: Polling = Polling()
    ):
        super().__init__(warehouse, warehouse.landing, polling)
        self._watchlist = watchlist

    def _screen(self, entries: DataFrame) -> DataFrame:
        message = F.when(F.col("kept"), F.struct(*MESSAGE_COLUMNS)).alias("message")
        return with_prefilter_flag(entries, self._watchlist).select(
            *ENTRY_KEY, "kept", message
        )

    def _write(self, kept_df: DataFrame, output_dir: str, batch_id: str) -> None:
        write_message_batches(kept_df.select("message.*"), output_dir, batch_id)


class Archiver(LogReader):
    """Appends every entry, undecoded, to the warehouse's entry table."""

    def __init__(self, warehouse: Warehouse, polling: Polling = Polling()):
        super().__init__(warehouse, warehouse.entries, polling)

    def _screen(self, entries: DataFrame) -> DataFrame:
        return entries.select(*ENTRY_COLUMNS, F.lit(True).alias("kept"))

    def _write(self, kept_df: DataFrame, output_dir: str, batch_id: str) -> None:
        batch_df = kept_df.select(*ENTRY_COLUMNS, F.lit(batch_id).alias("batch"))
        batch_df.write.parquet(output_dir, mode="append", partitionBy="batch")
