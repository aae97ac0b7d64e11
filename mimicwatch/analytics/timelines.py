"""Per-domain certificate timeline analytics.

The data is heavily skewed: a shared hosting domain can appear on a third of all certificates, so
no window here covers all raw rows of a domain. Rows are processed within timeline slices, and only
the per-slice aggregates are combined in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.functions.times import DAY, epoch_seconds, from_epoch_seconds
from mimicwatch.operators.scoring import PAIR_KEY, cross_join_brands, is_serious
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.scratch import materialize


def certificate_renewals(
    domains: DataFrame, lookback_seconds: int = DAY, slices: int | None = None
) -> DataFrame:
    """Compare each certificate of a domain, except the first, with the previous one.

    ``recent_certificates`` counts the certificates seen in the last ``lookback_seconds``. It is a
    running sum of +1 when a certificate is seen and -1 when it leaves the lookback window.

    Events are range-partitioned by domain and time into evenly sized ``slices``, by default one per
    shuffle partition, so even a burst within one second is spread across tasks. Each slice is
    processed independently, and the few timelines that cross a slice boundary are then adjusted.
    """
    slices = slices or int(
        domains.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    valid_df = domains.dropna(subset=["domain", "cert_sha256", "seen_at"])
    arrival_sql = "second, 1, struct(second, cert_sha256, issuer)"
    # Expiry events have a null certificate, so they sort before all arrivals in the same second.
    expiry_sql = f"second + {lookback_seconds + 1}, -1, NULL"
    events_df = valid_df.withColumn(
        "second", epoch_seconds(F.col("seen_at"))
    ).selectExpr(
        "domain",
        f"stack(2, {arrival_sql}, {expiry_sql}) AS (second, change, certificate)",
        # Without a salt, a burst's expiry events would share one key and land in one partition.
        f"pmod(hash(cert_sha256), {slices}) AS salt",
    )
    partitioned_df = events_df.repartitionByRange(
        slices, "domain", "second", "certificate", "salt"
    )
    slice_stats_df = materialize(
        _trace_within_partitions(
            partitioned_df.withColumn("slice", F.spark_partition_id())
        )
    )

    same_second_adjustment = F.when(
        F.col("second") == F.col("next_second"), F.col("next_change")
    ).otherwise(0)
    adjusted_df = slice_stats_df.join(
        F.broadcast(_compute_boundary_adjustments(slice_stats_df)),
        ["domain", "slice"],
        "left",
    ).select(
        "domain",
        "certificate",
        (F.zeroifnull("count_before") + F.col("position")).alias("position"),
        F.coalesce("previous", "last_before").alias("previous"),
        (
            F.zeroifnull("recent_before") + F.col("recent") + same_second_adjustment
        ).alias("recent"),
    )
    return adjusted_df.filter("certificate IS NOT NULL AND position > 1").select(
        "domain",
        "certificate.cert_sha256",
        "position",
        from_epoch_seconds("certificate.second").alias("seen_at"),
        F.expr("previous.cert_sha256 AS previous_sha256"),
        F.expr("certificate.second - previous.second AS gap_seconds"),
        F.expr("certificate.issuer IS DISTINCT FROM previous.issuer AS issuer_changed"),
        F.expr("recent AS recent_certificates"),
    )


def indicator_validity_periods(
    alerts: DataFrame, slice_seconds: int = DAY
) -> DataFrame:
    """Return the contiguous periods in which each shared indicator has a valid certificate."""
    valid_df = alerts.filter(is_serious()).filter("not_before <= not_after")
    spans_df = valid_df.select(
        "cert_sha256", "domain", "not_before", "not_after"
    ).distinct()
    spans_by_start_df = spans_df.groupBy(
        "domain", epoch_seconds(F.col("not_before")).alias("first")
    ).agg(
        F.max(epoch_seconds(F.col("not_after"))).alias("last"),
        F.count("*").alias("certificates"),
    )
    slice_spans_df = _merge_spans(
        spans_by_start_df, F.floor(F.col("first") / slice_seconds)
    )
    return _merge_spans(slice_spans_df, F.lit(0)).select(
        "domain",
        from_epoch_seconds("first").alias("valid_from"),
        from_epoch_seconds("last").alias("valid_until"),
        "certificates",
    )


def live_alert_exposure(
    alerts: DataFrame, days: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Count look-alike domains with a valid certificate per brand and ``live_date`` in ``days``.

    The count is a running sum of +1 on the day a validity period starts and -1 the day after it
    ends, so the cost does not depend on certificate lifetimes.
    """
    spans_df = (
        alerts.filter("not_before <= not_after")
        .groupBy(*PAIR_KEY, "severity", F.expr("unix_date(date(not_before)) AS first"))
        .agg(F.expr("max(unix_date(date(not_after))) AS last"))
    )
    preceding_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_spans_df = spans_df.withColumn(
        "first", F.greatest("first", F.max("last").over(preceding_window) + 1)
    )
    deltas_df = disjoint_spans_df.filter("first <= last").selectExpr(
        "brand_name", "severity", "stack(2, first, 1, last + 1, -1) AS (day, change)"
    )
    date_spine_df = cross_join_brands(days, watchlist).selectExpr(
        "brand_name", "live_date", "unix_date(live_date) AS day", "0 AS change"
    )
    daily_df = (
        deltas_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("brand_name", "day")
        .agg(
            F.max("live_date").alias("live_date"),
            F.sum("change").alias("change"),
            F.expr("sum(if(severity = 'CRITICAL', change, 0)) AS critical_change"),
        )
    )
    cumulative_window = Window.partitionBy("brand_name").orderBy("day")
    return daily_df.select(
        "live_date",
        "brand_name",
        F.sum("change").over(cumulative_window).alias("live_domains"),
        F.sum("critical_change").over(cumulative_window).alias("critical_domains"),
    ).filter("live_date IS NOT NULL")


def _trace_within_partitions(events_df: DataFrame) -> DataFrame:
    """Compute ``position``, ``previous`` and ``recent`` for each arrival within its own slice.

    A domain's first event in a slice is kept even if it is an expiry, to carry ``slice_change``.
    """
    slice_window = Window.partitionBy("domain", "slice")
    ordered_window = slice_window.orderBy("second", "certificate")
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    slice_stats_df = events_df.select(
        "*",
        F.row_number().over(ordered_window).alias("event"),
        F.count("certificate")
        .over(ordered_window.rowsBetween(frame_start, 0))
        .alias("position"),
        F.max("certificate")
        .over(ordered_window.rowsBetween(frame_start, -1))
        .alias("previous"),
        F.sum("change")
        .over(ordered_window.rowsBetween(frame_start, frame_end))
        .alias("slice_change"),
        F.sum("change").over(slice_window.orderBy("second")).alias("recent"),
    )
    return slice_stats_df.filter("certificate IS NOT NULL OR event = 1").drop(
        "event", "change", "salt"
    )


def _compute_boundary_adjustments(slice_stats_df: DataFrame) -> DataFrame:
    """Compute the offsets that other slices contribute to each slice's first and last domain.

    Returns at most two rows per slice. ``next_second`` is the second at which the domain's next
    slice begins, and ``next_change`` is the net change for that second across all later slices.
    """
    boundaries_df = slice_stats_df.groupBy("slice").agg(
        F.min(F.struct("domain", "second", "recent")).alias("head"),
        F.max(F.struct("domain", "certificate", "position", "slice_change")).alias(
            "tail"
        ),
    )
    domain = F.explode(F.array_distinct(F.array("head.domain", "tail.domain")))
    domain_boundaries_df = boundaries_df.withColumn("domain", domain).selectExpr(
        "domain",
        "slice",
        "if(head.domain = domain, head, NULL) AS head",
        "if(tail.domain = domain, tail, NULL) AS tail",
    )
    same_second_window = Window.partitionBy("domain", "head.second").orderBy(
        F.desc("slice")
    )
    domain_window = Window.partitionBy("domain").orderBy("slice")
    preceding_window = domain_window.rowsBetween(Window.unboundedPreceding, -1)
    return domain_boundaries_df.withColumn(
        "rest_of_second", F.sum("head.recent").over(same_second_window)
    ).select(
        "domain",
        "slice",
        F.sum("tail.position").over(preceding_window).alias("count_before"),
        F.sum("tail.slice_change").over(preceding_window).alias("recent_before"),
        F.max("tail.certificate").over(preceding_window).alias("last_before"),
        F.lead("head.second").over(domain_window).alias("next_second"),
        F.lead("rest_of_second").over(domain_window).alias("next_change"),
    )


def _merge_spans(spans_df: DataFrame, partition_key: Column) -> DataFrame:
    """Merge adjacent or overlapping whole-second intervals per domain and ``partition_key``."""
    ordered_window = Window.partitionBy("domain", "part").orderBy("first")
    previous_max_end = F.max("last").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("part", partition_key)
        .withColumn("opens_run", F.col("first") > previous_max_end + 1)
        .withColumn("run", F.count_if("opens_run").over(ordered_window))
        .groupBy("domain", "part", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("certificates").alias("certificates"),
        )
    )
