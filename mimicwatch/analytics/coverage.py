"""Measure certificate overlap between CT logs and select the logs worth monitoring.

Certificates seen by the same set of logs are interchangeable for both analyses, so each starts by
counting certificates per log set. The size of that summary depends on the number of logs (a few
dozen) rather than on traffic volume.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mimicwatch.sources.scratch import ScratchSpace, materialize

# Summaries up to this many rows are processed on the driver to avoid a Spark job per iteration.
LOCAL_SUMMARY_ROWS = 50_000

_COVER_STEP_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "log_name": pa.string(),
        "added": pa.int64(),
        "covered": pa.int64(),
    }
)


def count_certificates_by_log_set(messages: DataFrame) -> DataFrame:
    """Count the ``certificates`` seen by exactly each sorted set of ``logs``."""
    valid_messages = messages.dropna(subset=["sha256", "log_name"])
    logs_per_cert = valid_messages.groupBy("sha256").agg(
        F.sort_array(F.collect_set("log_name")).alias("logs")
    )
    return logs_per_cert.groupBy("logs").agg(F.count("*").alias("certificates"))


def log_overlap(messages: DataFrame) -> DataFrame:
    """Compute the shared certificate count and Jaccard index for each pair of overlapping logs."""
    log_sets = materialize(count_certificates_by_log_set(messages))
    exploded_logs = log_sets.select("*", F.posexplode("logs").alias("offset", "log_a"))
    log_totals = exploded_logs.groupBy("log_a").agg(
        F.sum("certificates").alias("certificates_a")
    )
    log_pairs = exploded_logs.withColumn(
        "log_b", F.expr("explode(slice(logs, offset + 2, size(logs)))")
    )
    shared_counts = log_pairs.groupBy("log_a", "log_b").agg(
        F.sum("certificates").alias("shared")
    )
    overlap_df = shared_counts.join(log_totals, "log_a").join(
        log_totals.toDF("log_b", "certificates_b"), "log_b"
    )
    return overlap_df.selectExpr(
        "log_a",
        "log_b",
        "certificates_a",
        "certificates_b",
        "shared",
        "shared / (certificates_a + certificates_b - shared) AS jaccard",
    )


def choose_covering_logs(
    suspects: DataFrame, local_rows: int = LOCAL_SUMMARY_ROWS
) -> DataFrame:
    """Rank logs by greedy set cover: each step adds the most uncovered suspect certificates."""
    spark = suspects.sparkSession
    selected_logs = []
    with ScratchSpace(spark, "coverage") as scratch:
        uncovered, row_count = scratch.keep_counting(
            count_certificates_by_log_set(suspects)
        )
        while row_count > local_rows:
            by_log = uncovered.select(
                F.explode("logs").alias("log"), "certificates"
            ).groupBy("log")
            best = (
                by_log.agg(F.sum("certificates").alias("gain"))
                .orderBy(F.desc("gain"), "log")
                .first()
            )
            selected_logs.append(best)
            remaining = uncovered.filter(~F.array_contains("logs", best.log))
            uncovered, row_count = scratch.keep_counting(remaining)
        selected_logs.extend(_greedy_set_cover(uncovered.collect()))

    steps, covered = [], 0
    for step, (log, added) in enumerate(selected_logs, start=1):
        covered += added
        steps.append(
            {"step": step, "log_name": log, "added": added, "covered": covered}
        )
    report = spark.createDataFrame(pa.Table.from_pylist(steps, _COVER_STEP_SCHEMA))
    return report.withColumn("covered_share", F.try_divide("covered", F.lit(covered)))


def _greedy_set_cover(log_sets: list[Row]) -> Iterator[tuple[str, int]]:
    while log_sets:
        gains = Counter()
        for logs, cert_count in log_sets:
            for log in logs:
                gains[log] += cert_count
        best_log = min(gains, key=lambda log: (-gains[log], log))
        yield best_log, gains[best_log]
        log_sets = [
            (logs, cert_count) for logs, cert_count in log_sets if best_log not in logs
        ]
