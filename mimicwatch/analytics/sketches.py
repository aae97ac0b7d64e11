"""Approximate traffic metrics from mergeable, bounded-size sketches that avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.hostnames import parent_domain
from mimicwatch.functions.times import seconds_between

# 2^13 hashes: at most 64 kB, a standard error of 1.1%, and exact for smaller sets.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_daily_domain_sketches(sightings: DataFrame) -> DataFrame:
    """Build one theta sketch of distinct domains per log and day.

    Unlike HyperLogLog, the estimate depends only on the set of values and not on row order.
    """
    dated_sightings = sightings.withColumn("seen_date", F.to_date("seen_at")).dropna(
        subset=["seen_date"]
    )
    # Sketches ignore empty strings, so hash the domain to make sure an empty one is counted.
    sketch = F.theta_sketch_agg(F.xxhash64("domain"), SKETCH_BITS)
    return dated_sightings.groupBy("ct_log", "seen_date").agg(
        F.count("*").alias("name_rows"), sketch.alias("sketch")
    )


def estimate_distinct_domains(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct domains per log for each day and the ``days``-day window ending on it."""
    exploded_sketches = sketches.withColumn(
        "age", F.expr(f"explode(sequence(0, {days - 1}))")
    )
    is_current_day = F.col("age") == 0
    by_window_end = exploded_sketches.groupBy(
        "ct_log", F.date_add("seen_date", "age").alias("seen_date")
    )
    estimates = by_window_end.agg(
        F.max(F.when(is_current_day, F.col("name_rows"))).alias("name_rows"),
        F.max(F.when(is_current_day, F.theta_sketch_estimate("sketch"))).alias(
            "day_domains"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
            "week_domains"
        ),
    )
    return estimates.filter("name_rows IS NOT NULL")


def compute_landing_latency(messages: DataFrame) -> DataFrame:
    """Compute each log's p50, p90, p99 and max seconds from ``seen_at`` to ``landed_at``."""
    delay = seconds_between(F.col("seen_at"), F.col("landed_at"))
    per_log = (
        messages.select("ct_log", delay.alias("delay"))
        .groupBy("ct_log")
        .agg(
            F.count("delay").alias("messages"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
    )
    return per_log.filter("messages > 0").selectExpr(
        "ct_log", "messages", "max_delay", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def find_frequent_parent_domains(
    sightings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find parent domains that account for at least ``min_share`` of sightings, in a single pass.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, here
    under a quarter of ``min_share``. A threshold of three quarters of ``min_share`` therefore
    reports every parent that reaches ``min_share`` and none below half of it.
    """
    threshold = 0.75 * min_share
    top_k_expr = (
        f"approx_top_k(parent, {round(2 / min_share)}, {round(16 / min_share)})"
    )
    parents = sightings.select(parent_domain(F.col("domain")).alias("parent"))
    parent_counts = parents.selectExpr(
        "count(*) AS total", f"{top_k_expr} AS top"
    ).select("total", F.inline("top"))
    heavy_hitters = parent_counts.filter(F.col("count") >= threshold * F.col("total"))
    return heavy_hitters.selectExpr("item AS parent", "count AS name_rows")
