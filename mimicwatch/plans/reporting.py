"""Alert reports for brand owners and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.analytics import reports, timelines
from mimicwatch.operators.domains import dedup_domains
from mimicwatch.sources.inputs import Inputs


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by brand, day and attack type, with subtotals."""
    return reports.alert_rollup(Inputs(spark, data_dir).alerts)


def abuse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of domains that impersonate a brand, per issuer and per TLD."""
    inputs = Inputs(spark, data_dir)
    return reports.abuse_rates(dedup_domains(inputs.sightings), inputs.alerting_pairs)


def top_alerts_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten domains per brand and day, excluding those cleared by analysts."""
    inputs = Inputs(spark, data_dir)
    return reports.top_alerts_per_brand(inputs.alerts, inputs.labels)


def brand_alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a brand's alert volume is at least twice its prior-week baseline."""
    return reports.brand_alert_spikes(Inputs(spark, data_dir).alerts)


def abused_parent_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered domains with many alerting hostnames, such as free hosting services."""
    inputs = Inputs(spark, data_dir)
    return reports.abused_parent_domains(inputs.sightings, inputs.alerting_pairs)


def multi_brand_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certificates that target multiple brands."""
    inputs = Inputs(spark, data_dir)
    return reports.multi_brand_certificates(inputs.sightings, inputs.alerts)


def live_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's lookalikes with a valid certificate on each day that has messages."""
    inputs = Inputs(spark, data_dir)
    dates = (
        inputs.table("cert_messages")
        .selectExpr("date(received_at) AS live_date")
        .distinct()
    )
    return timelines.live_alert_exposure(inputs.alerts, dates, inputs.watchlist)


def indicator_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periods during which partners should block each shared indicator."""
    return timelines.indicator_validity_periods(Inputs(spark, data_dir).alerts)
