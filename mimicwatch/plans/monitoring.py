"""Monitoring jobs for log health and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.analytics import coverage, ingest, sketches, tree_hashes
from mimicwatch.operators.messages import extract_fields, build_raw_rows
from mimicwatch.operators.prefilter import prefilter_certificates
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.warehouse import Warehouse


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that pass each collector stage, per log and overall."""
    inputs = Inputs(spark, data_dir)
    return ingest.ingest_stats(inputs.entries, inputs.watchlist)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded and silently skipped lines of each landing file."""
    return ingest.landing_file_audit(Inputs(spark, data_dir).lines)


def log_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the index ranges missing from the entry archive."""
    return ingest.log_index_gaps(Inputs(spark, data_dir).table("log_entries"))


def log_tree_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the archive's largest complete Merkle subtrees for verification against the logs."""
    return tree_hashes.log_tree_hashes(Inputs(spark, data_dir).entries)


def log_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the availability and collector lag of each log."""
    inputs = Inputs(spark, data_dir)
    return ingest.log_backlog(inputs.table("log_heads"), inputs.table("log_cursors"))


def precertificate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match precertificates to final certificates, whose new fingerprints duplicate alerts."""
    return ingest.precertificate_pairs(Inputs(spark, data_dir).entries)


def log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the certificates shared by each pair of logs to identify redundant logs."""
    return coverage.log_overlap(Inputs(spark, data_dir).table("cert_messages"))


def choose_covering_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logs by marginal coverage of suspicious certificates, a better criterion than size."""
    inputs = Inputs(spark, data_dir)
    return coverage.choose_covering_logs(
        prefilter_certificates(inputs.messages, inputs.watchlist)
    )


def approx_distinct_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one sketch per log and day, then estimate daily and weekly distinct domain counts."""
    daily_sketches = sketches.build_daily_domain_sketches(
        Inputs(spark, data_dir).sightings
    )
    stored_sketches = Warehouse(spark, output_dir).store(
        "domain_sketches", daily_sketches
    )
    return sketches.estimate_distinct_domains(stored_sketches)


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from log entry to landing for each log."""
    return sketches.compute_landing_latency(
        extract_fields(build_raw_rows(Inputs(spark, data_dir).lines))
    )


def approx_heavy_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registered domains that account for at least 0.1% of all hostnames in the logs."""
    return sketches.find_frequent_parent_domains(Inputs(spark, data_dir).sightings)
