"""Helpers for starting streaming queries.

Every job takes ``every``: a processing-time trigger interval such as ``"1 minute"``, or ``None``
to process all available data and then stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    Delivery is at-least-once: a batch may be replayed after a restart.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def run_periodically(
    spark: SparkSession, action: Callable[[], object], checkpoint_path: str, every: str
) -> StreamingQuery:
    """Start a query that calls ``action`` now and at every interval, even if no data arrives."""
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        rate_stream, lambda batch_df, batch_id: action(), checkpoint_path, every
    )
