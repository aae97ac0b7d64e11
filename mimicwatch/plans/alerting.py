"""Jobs that score domains against brands and build the alerts table and triage queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.jobs import alerts
from mimicwatch.jobs.backfill import rebuild_from_archive
from mimicwatch.jobs.domains import build_domain_rows
from mimicwatch.operators import scoring
from mimicwatch.operators.domains import DOMAIN_KEY
from mimicwatch.operators.keys import lookup_join
from mimicwatch.operators.messages import typed_fields
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.warehouse import Warehouse


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triage queue: the latest alert per domain and brand, highest score first."""
    return scoring.triage_queue(Inputs(spark, data_dir).alerts)


def entries_to_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch pipeline from log entries to the partner export and return the triage queue."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    rebuild_from_archive(warehouse, inputs.entries, inputs.watchlist)
    return scoring.triage_queue(warehouse.alerts.read())


def remove_allowlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each certificate's non-allowlisted domains with their earliest ``seen_at``."""
    inputs = Inputs(spark, data_dir)
    non_allowlisted = scoring.remove_allowlisted(inputs.sightings, inputs.watchlist)
    return non_allowlisted.groupBy(*DOMAIN_KEY).agg(F.min("seen_at").alias("seen_at"))


def brand_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four similarity features for every non-allowlisted domain against every brand."""
    inputs = Inputs(spark, data_dir)
    return scoring.compute_brand_pair_features(inputs.sightings, inputs.watchlist)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attack type, score and severity for all similar pairs, even below the alert threshold."""
    inputs = Inputs(spark, data_dir)
    scored_pairs = scoring.score_pairs(inputs.sightings, inputs.watchlist)
    return scored_pairs.select(*scoring.PAIR_KEY, *scoring.SCORE_COLUMNS)


def build_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one alert per certificate, domain and impersonated brand."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    alerts.build_alerts(warehouse, inputs.sightings, inputs.watchlist)
    return warehouse.alerts.read().select(*scoring.ALERT_COLUMNS)


def rescore_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write alerts using the original watchlist, then refresh them using the revised watchlist.

    Returns the refreshed alerts with their ``previous_score``, which is null for new alerts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.domains.replace(build_domain_rows(typed_fields(inputs.messages)))
    alerts.refresh_alerts(warehouse, inputs.watchlist)
    join_key = scoring.ALERT_KEY
    previous_scores = warehouse.alerts.read().selectExpr(
        *join_key, "threat_score AS previous_score"
    )
    alerts.refresh_alerts(warehouse, inputs.revised_watchlist)
    return lookup_join(
        warehouse.alerts.read().select(*scoring.ALERT_COLUMNS),
        previous_scores,
        join_key,
        "left",
    )
