"""Periodic alert reports for brand owners and service operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.functions.hostnames import parent_domain
from mimicwatch.operators.keys import semi_join, top_per_key
from mimicwatch.operators.labels import BENIGN, PHISHING
from mimicwatch.sources.scratch import materialize


def alert_rollup(alerts: DataFrame) -> DataFrame:
    """Roll up alert metrics by brand, day and attack type.

    ``grain`` is the number of dimensions a row is grouped by, with 0 for the grand total.
    """
    dimensions = ["brand_name", "seen_date", "attack_type"]
    counts = {
        "alerts": F.count("*"),
        "domains": F.count_distinct("domain"),
        "certificates": F.count_distinct("cert_sha256"),
        "critical": F.count_if(F.col("severity") == "CRITICAL"),
    }
    rollup_df = (
        alerts.withColumn("seen_date", F.to_date("seen_at"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("grain"),
            *[count.alias(name) for name, count in counts.items()],
            F.avg("threat_score").alias("mean_score"),
        )
    )
    # A rollup of empty input has no grand total, so add a zero row; max() keeps any real total.
    zero_total = alerts.sparkSession.range(1).selectExpr(
        *[f"0 AS {name}" for name in ("grain", *counts)]
    )
    grouped = rollup_df.unionByName(zero_total, allowMissingColumns=True).groupBy(
        "grain", *dimensions
    )
    return grouped.agg(*[F.max(name).alias(name) for name in (*counts, "mean_score")])


def abuse_rates(domains: DataFrame, alert_pairs: DataFrame) -> DataFrame:
    """Compute the fraction of domains that alert, per issuer and per top-level domain.

    ``domains`` holds deduplicated sightings and ``alert_pairs`` the alerting domain-brand pairs.
    ``lift`` is the group's rate divided by the overall rate.
    """
    domain_dimensions = domains.selectExpr(
        "domain",
        "stack(3, 'issuer', issuer, 'tld', tld, 'all', NULL) AS (dimension, member)",
    ).distinct()
    alerted_domains = alert_pairs.selectExpr("domain", "true AS alerts").distinct()
    rates = materialize(
        domain_dimensions.join(alerted_domains, "domain", "left")
        .groupBy("dimension", "member")
        .agg(F.count("*").alias("domains"), F.count("alerts").alias("alerted_domains"))
        .withColumn("rate", F.expr("alerted_domains / domains"))
    )
    overall_rate = rates.filter("dimension = 'all'").agg(F.max("rate")).scalar()
    return rates.filter("dimension != 'all'").withColumn(
        "lift", F.try_divide("rate", overall_rate)
    )


def top_alerts_per_brand(
    alerts: DataFrame, labels: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each brand's daily takedown list: its highest-scoring domains not labelled benign."""
    daily_alerts = (
        _with_seen_date(alerts)
        .groupBy("brand_name", "seen_date", "domain", "threat_score")
        .agg(F.count_distinct("cert_sha256").alias("certificates"))
        .join(labels.select("domain", "label"), "domain", "left")
    )
    label = F.col("label")
    order = [F.desc("threat_score"), F.desc("certificates"), "domain"]
    open_alerts = daily_alerts.filter(~label.eqNullSafe(BENIGN))
    return top_per_key(
        open_alerts, ["brand_name", "seen_date"], order, limit, "position"
    ).select(
        "brand_name",
        "seen_date",
        "position",
        "domain",
        "threat_score",
        "certificates",
        label.eqNullSafe(PHISHING).alias("confirmed"),
    )


def brand_alert_spikes(
    alerts: DataFrame, min_domains: int = 5, min_ratio: int = 2, days: int = 7
) -> DataFrame:
    """Find days on which a brand's count of alerting domains spikes.

    A spike is at least ``min_domains`` domains and at least ``min_ratio`` times the daily mean of
    the preceding ``days`` days.
    """
    by_brand_day = _with_seen_date(alerts).groupBy("brand_name", "seen_date")
    trailing_window = (
        Window.partitionBy("brand_name")
        .orderBy(F.unix_date("seen_date"))
        .rangeBetween(-days, -1)
    )
    domain_count = F.col("domains")
    prior_total = F.col("prior_total")
    return (
        by_brand_day.agg(F.count_distinct("domain").alias("domains"))
        .withColumn(
            "prior_total",
            F.coalesce(F.sum(domain_count).over(trailing_window), F.lit(0)),
        )
        .filter(
            (domain_count >= min_domains)
            & (days * domain_count >= min_ratio * prior_total)
        )
        .withColumn("ratio", F.try_divide(days * domain_count, prior_total))
    )


def abused_parent_domains(
    sightings: DataFrame, alert_pairs: DataFrame, min_alerted: int = 3
) -> DataFrame:
    """Find registered domains, such as free hosting services, with many alerting subdomains."""
    parent = parent_domain(F.col("domain")).alias("parent")
    abused_parents = materialize(
        alert_pairs.groupBy(parent)
        .agg(
            F.count_distinct("domain").alias("alerted_domains"),
            F.count_distinct("brand_name").alias("brands_targeted"),
            F.max("threat_score").alias("max_score"),
        )
        .filter(F.col("alerted_domains") >= min_alerted)
    )
    subdomains = semi_join(
        sightings.select(parent, "domain"), abused_parents, ["parent"]
    )
    domain_counts = subdomains.groupBy("parent").agg(
        F.count_distinct("domain").alias("domains")
    )
    return abused_parents.join(domain_counts, "parent").selectExpr(
        "parent",
        "domains",
        "alerted_domains",
        "brands_targeted",
        "alerted_domains / domains AS alerted_share",
        "max_score",
    )


def multi_brand_certificates(sightings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find certificates whose domains imitate multiple brands, an indicator of phishing kits."""
    multi_brand_certs = materialize(
        alerts.filter("cert_sha256 IS NOT NULL")
        .groupBy("cert_sha256")
        .agg(
            F.sort_array(F.collect_set("brand_name")).alias("brand_names"),
            F.count_distinct("domain").alias("alerted_domains"),
            F.max("threat_score").alias("max_score"),
            F.min("seen_at").alias("first_seen_at"),
        )
        .filter("size(brand_names) > 1")
    )
    by_cert = semi_join(sightings, multi_brand_certs, ["cert_sha256"]).groupBy(
        "cert_sha256"
    )
    domain_counts = by_cert.agg(F.count_distinct("domain").alias("total_domains"))
    return multi_brand_certs.join(domain_counts, "cert_sha256").select(
        "cert_sha256",
        "brand_names",
        "alerted_domains",
        "total_domains",
        "max_score",
        "first_seen_at",
    )


def _with_seen_date(alerts: DataFrame) -> DataFrame:
    return alerts.filter("seen_at IS NOT NULL").withColumn(
        "seen_date", F.to_date("seen_at")
    )
