"""Warehouse jobs: load the watchlist, the raw table and the domain table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.functions.json_values import get_json_string
from mimicwatch.jobs import quarantine
from mimicwatch.jobs.domains import build_domain_rows, merge_domains
from mimicwatch.jobs.raw import parse_landing_lines
from mimicwatch.jobs.watchlist import store_watchlist
from mimicwatch.operators import domains, messages
from mimicwatch.operators.keys import lookup_join
from mimicwatch.operators.watchlist import count_terms
from mimicwatch.sources import landing
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.warehouse import Warehouse


def load_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the watchlist as four flat tables and return the brand count for each term."""
    watchlist = Inputs(spark, data_dir).watchlist
    return count_terms(*store_watchlist(Warehouse(spark, output_dir), watchlist))


def load_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the captured landing files and append their valid lines in full to the raw table."""
    warehouse = Warehouse(spark, output_dir)
    landing.restore_files(
        Inputs(spark, data_dir).table("landing_lines"), warehouse.landing
    )
    commit = warehouse.raw.append(
        parse_landing_lines(landing.read_lines(spark, warehouse.landing))
    )
    return warehouse.raw.read(commit).select(
        "file_name",
        get_json_string("v", "$.message_type").alias("message_type"),
        get_json_string("v", "$.data.leaf_cert.sha256").alias("sha256"),
        F.coalesce("exact_text", F.to_json("v")).alias("v"),
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed certificate fields from each landing line that is valid JSON."""
    raw_rows = messages.build_raw_rows(Inputs(spark, data_dir).lines)
    return messages.extract_fields(raw_rows.select("file_name", "line_no", "v"))


def validate_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid messages, quarantine invalid ones and return the latter with failure reasons."""
    tables = quarantine.validate_messages(
        Warehouse(spark, output_dir), Inputs(spark, data_dir).messages
    )
    return tables.quarantine.select("sha256", "log_name", "received_at", "reasons")


def normalize_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's domains, split into labels and with homoglyphs normalized."""
    return Inputs(spark, data_dir).sightings


def dedup_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings by domain and certificate, keeping the earliest."""
    return domains.dedup_domains(Inputs(spark, data_dir).sightings)


def build_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landing lines into the raw table, then into the domain table as a single batch."""
    warehouse = Warehouse(spark, output_dir)
    raw_commit = warehouse.raw.append(
        messages.build_raw_rows(Inputs(spark, data_dir).lines)
    )
    certificates = messages.extract_fields(warehouse.raw.written_by(raw_commit))
    commit = warehouse.domains.append(
        build_domain_rows(certificates), raw_version=raw_commit.version
    )
    return warehouse.domains.read(commit).select(*domains.DOMAIN_COLUMNS)


def upsert_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Store the domains received before ``new_since``, then upsert the later ones by key.

    Returns the merged table, with each row's merge result in the ``outcome`` column.
    """
    table = Warehouse(spark, output_dir).domains
    certificates = messages.typed_fields(Inputs(spark, data_dir).messages)
    is_new = F.col("received_at") >= F.lit(new_since.isoformat()).cast("timestamp_ntz")
    table.initialise(build_domain_rows(certificates.filter(~is_new)))
    changes = merge_domains(table, build_domain_rows(certificates.filter(is_new)))
    merged = table.read().select(*domains.DOMAIN_COLUMNS)
    return lookup_join(merged, changes, domains.DOMAIN_KEY, "left").fillna(
        {"outcome": "unchanged"}
    )


def search_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2025, 3, 10),
    last: date = date(2025, 3, 23),
) -> DataFrame:
    """Rebuild the domain table from the messages and search it for each brand token."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, output_dir).domains
    table.replace(build_domain_rows(messages.typed_fields(inputs.messages)))
    search_terms = inputs.table("brands").selectExpr("brand_token AS needle")
    return domains.search_domains(table.read(), search_terms, first, last)
