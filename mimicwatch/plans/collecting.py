"""Collector jobs: select logs, read and decode entries, and land suspicious certificates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.jobs.backfill import land_archive
from mimicwatch.jobs.collector import Collector
from mimicwatch.operators import decode, logs, prefilter
from mimicwatch.sources import landing, replies
from mimicwatch.sources.archive import read_archive
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.scratch import materialize, materialize_small
from mimicwatch.sources.warehouse import Warehouse


def log_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable high-volume logs in each snapshot of the public log list."""
    return logs.build_log_catalog(Inputs(spark, data_dir).table("log_lists"))


def discover_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four largest usable logs to follow from the latest readable log list."""
    return Inputs(spark, data_dir).followed_logs.fillna({"tree_size": 0})


def plan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index range to read in the next cycle for each log with new entries."""
    inputs = Inputs(spark, data_dir)
    ranges = logs.plan_ranges(inputs.log_sizes, inputs.table("log_cursors"))
    non_empty_ranges = ranges.filter("start_index < end_index")
    return non_empty_ranges.select("log_url", "start_index", "end_index", "tree_size")


def entry_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the entries as JSON responses, then read each planned range up to its first gap."""
    responses_dir = Warehouse(spark, output_dir).folder("replies")
    replies.save_replies(Inputs(spark, data_dir).table("log_entries"), responses_dir)
    ranges = materialize_small(plan_ranges(spark, data_dir))
    entries = materialize(replies.read_replies(ranges, responses_dir))
    return logs.get_contiguous_entries(entries, logs.with_next_index(ranges, entries))


def advance_cursors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Advance each log's stored cursor by one cycle, stopping at the first missing index."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, output_dir).cursors
    table.initialise(inputs.table("log_cursors"))
    previous_cursors = table.read()
    log_sizes = inputs.log_sizes.filter("tree_size IS NOT NULL")
    ranges = materialize_small(logs.plan_ranges(log_sizes, previous_cursors))
    progress = logs.with_next_index(
        ranges, read_archive(ranges, inputs.table("log_entries"))
    )
    table.replace(logs.moved_cursors(previous_cursors, progress))
    return (
        table.read()
        .join(previous_cursors.toDF("log_url", "previous_index"), "log_url", "left")
        .join(ranges, "log_url", "left")
        .selectExpr(
            "log_url",
            "previous_index",
            "coalesce(next_index - start_index, 0) AS received",
            "next_index",
        )
    )


def decode_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the timestamp, entry type and certificate fingerprint of each log entry."""
    return decode.decode_entries(Inputs(spark, data_dir).entries)


def extract_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the names, issuer and validity period of the certificate in each log entry."""
    return decode.extract_certificates(Inputs(spark, data_dir).entries)


def build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each log entry to a message listing all hostnames on its certificate."""
    return decode.build_messages(Inputs(spark, data_dir).entries)


def candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hostnames that pass the prefilter by substring match or edit distance."""
    inputs = Inputs(spark, data_dir)
    return prefilter.candidate_names(inputs.messages, inputs.watchlist)


def prefilter_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full messages that pass the prefilter, with the hostnames that matched."""
    inputs = Inputs(spark, data_dir)
    return prefilter.prefilter_certificates(inputs.messages, inputs.watchlist)


def write_message_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all messages to small gzipped JSON Lines landing files and read them back."""
    landing_dir = Warehouse(spark, output_dir).landing
    landing.write_message_batches(Inputs(spark, data_dir).messages, landing_dir)
    return landing.read_messages(spark, landing_dir)


def backfill_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill landing files with the archive's suspicious certificates and read them back."""
    inputs = Inputs(spark, data_dir)
    landing_dir = land_archive(
        Warehouse(spark, output_dir), inputs.entries, inputs.watchlist
    )
    return landing.read_messages(spark, landing_dir).drop("file_name")


def collect_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one collector cycle on the captured logs and return read and retained counts per log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.cursors.initialise(inputs.table("log_cursors"))
    source = partial(read_archive, entries=inputs.entries)
    report = (
        Collector(warehouse, inputs.watchlist).run(inputs.followed_logs, source).report
    )
    return report.drop("cycle", "next_index").join(
        warehouse.cursors.read(), "log_url", "left"
    )
