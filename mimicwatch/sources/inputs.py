"""Captured input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.operators import logs, scoring
from mimicwatch.operators.domains import normalize_domains
from mimicwatch.operators.keys import repartition_small_scan
from mimicwatch.operators.labels import domain_labels
from mimicwatch.operators.messages import typed_fields
from mimicwatch.operators.watchlist import Watchlist

BRAND_SCHEMA = "brand_name string, brand_token string, legit_domains array<string>, keywords array<string>"
_MESSAGE_SCHEMA = """
    sha256 string, all_domains array<string>, issuer string, not_before bigint, not_after bigint,
    seen double, log_name string, received_at timestamp_ntz
"""

# Explicit schemas avoid a schema inference job on each read and fail loudly if a column changes.
SCHEMAS = {
    "log_lists": "fetched_at timestamp_ntz, body string",
    "log_heads": "log_url string, reachable boolean, tree_size bigint",
    "log_cursors": "log_url string, next_index bigint",
    "log_entries": """
        log_url string, entry_index bigint, log_name string, leaf_input string, extra_data string
    """,
    "cert_messages": _MESSAGE_SCHEMA,
    "idn_messages": _MESSAGE_SCHEMA,
    "confusable_letters": "letter string, looks_like string",
    "landing_lines": "file_name string, line_no bigint, line string, landed_at timestamp_ntz",
    "brands": BRAND_SCHEMA,
    "brands_revised": BRAND_SCHEMA,
    "verdicts": "verdict_id bigint, domain string, verdict string, decided_at timestamp_ntz",
    "role_edges": "role_name string, inherits string",
    "role_grants": "role_name string, object_name string, privilege string",
}


class Inputs:
    """The input tables in a directory, plus the derived views that most jobs use."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self._folder = str(input_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @cached_property
    def log_sizes(self) -> DataFrame:
        """The current tree size of each reachable log."""
        return logs.log_sizes(self.table("log_heads"))

    @cached_property
    def followed_logs(self) -> DataFrame:
        """The busiest usable logs, with their tree sizes."""
        candidates = logs.get_current_logs(
            logs.build_log_catalog(self.table("log_lists"))
        )
        return logs.select_top_logs(candidates, self.table("log_heads"))

    @cached_property
    def entries(self) -> DataFrame:
        """Encoded log entries."""
        return repartition_small_scan(self.table("log_entries"), splits_per_core=1)

    @cached_property
    def lines(self) -> DataFrame:
        """Raw lines from the landing files."""
        return repartition_small_scan(self.table("landing_lines"), splits_per_core=0.5)

    @cached_property
    def messages(self) -> DataFrame:
        """One flattened message per sighting of a certificate in a log."""
        return repartition_small_scan(self.table("cert_messages"), 0.5, "sha256")

    @cached_property
    def sightings(self) -> DataFrame:
        """One normalized row per domain in each message."""
        return normalize_domains(typed_fields(self.messages))

    @cached_property
    def watchlist(self) -> Watchlist:
        return Watchlist(self.table("brands"))

    @cached_property
    def revised_watchlist(self) -> Watchlist:
        return Watchlist(self.table("brands_revised"))

    @cached_property
    def alerts(self) -> DataFrame:
        """One scored row per (certificate, domain, brand) that meets the alert threshold."""
        return scoring.first_alerts(self.sightings, self.watchlist)

    @cached_property
    def alerting_pairs(self) -> DataFrame:
        """One scored row per (domain, brand) pair that meets the alert threshold."""
        return scoring.alerting_pairs(self.sightings, self.watchlist)

    @cached_property
    def labels(self) -> DataFrame:
        """The latest analyst label for each domain."""
        return domain_labels(self.table("verdicts"))
