"""Continuous ingestion from Certificate Transparency logs.

Each log's position is tracked in the cursor table rather than as a source offset. Spark fixes
offsets before reading a batch, so one log failing midway would fail the batch for all logs.
Cursors are updated after the read and advance only as far as the entries actually received.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mimicwatch.jobs.collector import CollectionResult, LogReader
from mimicwatch.operators.decode import ENTRY_KEY
from mimicwatch.operators.logs import (
    get_current_logs,
    build_log_catalog,
    log_sizes,
    select_top_logs,
)
from mimicwatch.sources.archive import read_archive
from mimicwatch.sources.inputs import SCHEMAS
from mimicwatch.sources.live import LiveLogClient
from mimicwatch.sources.scratch import ScratchSpace, materialize_small
from mimicwatch.sources.store import Table
from mimicwatch.streaming.triggers import for_each_batch, run_periodically

POLL_INTERVAL = "20 seconds"
# Entries that are already fetched need no delay between cycles, so many cycles run in parallel.
CYCLES_PER_COMMIT = 2_000


def start_entry_stream(
    reader: LogReader,
    logs: DataFrame,
    entry_stream: DataFrame,
    every: str | None = POLL_INTERVAL,
    cycles_per_commit: int = CYCLES_PER_COMMIT,
) -> StreamingQuery:
    """Run the reader on a stream of entries that may be duplicated or out of order.

    ``logs`` must have ``log_url`` and ``tree_size`` columns. Entries that arrive ahead of a missing
    index are buffered in a table until the gap is filled, then delivered and removed from it.
    """
    warehouse = reader.warehouse
    buffer_table = Table(
        warehouse.spark, warehouse.folder("held_entries"), SCHEMAS["log_entries"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        available = buffer_table.read().unionByName(batch_df)
        source = partial(read_archive, entries=available)
        result = reader.run(logs, source, cycles_per_commit)
        while result.more_waiting:
            result = reader.run(logs, source, cycles_per_commit)
        cursors = result.report.groupBy("log_url").agg(
            F.max("next_index").alias("next_index")
        )
        pending = available.join(cursors, "log_url").filter(
            "entry_index >= coalesce(next_index, 0)"
        )
        buffer_table.replace(pending.dropDuplicates(list(ENTRY_KEY)))

    return for_each_batch(entry_stream, process_batch, buffer_table.checkpoint, every)


def discover_live_logs(reader: LogReader, client: LiveLogClient) -> DataFrame:
    """Download the log list, poll the candidate logs and select the busiest."""
    catalog = build_log_catalog(client.log_list(reader.warehouse.spark), reader.polling)
    candidates = get_current_logs(catalog)
    top_logs = select_top_logs(candidates, client.heads(candidates), reader.polling)
    return materialize_small(top_logs.select("log_url", "log_name"))


def poll_live_logs(
    reader: LogReader, client: LiveLogClient, logs: DataFrame
) -> CollectionResult:
    """Fetch each log's tree size and run one cycle. Unreachable logs are retried next cycle."""
    logs_with_sizes = logs.join(log_sizes(client.heads(logs)), "log_url", "left")
    with ScratchSpace(reader.warehouse.spark, "answers") as scratch:
        return reader.run(
            logs_with_sizes, lambda ranges: scratch.keep(client.entries(ranges))
        )


def start_live_polling(
    reader: LogReader,
    client: LiveLogClient = LiveLogClient(),
    every: str = POLL_INTERVAL,
) -> StreamingQuery:
    """Select the busiest public logs, then poll them over HTTP on every trigger until stopped."""
    logs = discover_live_logs(reader, client)
    warehouse = reader.warehouse
    poll = partial(poll_live_logs, reader, client, logs)
    return run_periodically(warehouse.spark, poll, warehouse.cursors.checkpoint, every)
