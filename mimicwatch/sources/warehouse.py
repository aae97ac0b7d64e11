"""Warehouse table schemas and locations, all under a single root directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.sources.inputs import SCHEMAS
from mimicwatch.sources.scratch import ScratchSpace
from mimicwatch.sources.store import Table

RAW_SCHEMA = """
    file_name string, landed_at timestamp_ntz, v variant, exact_text string, loaded_at timestamp_ntz
"""

# ``batch_start`` is the start of the arrival window a row was deduplicated in; null for bulk loads.
DOMAIN_SCHEMA = """
    cert_sha256 string, domain string, registered_sld string, tld string, sld_norm string,
    is_wildcard boolean, issuer string, not_before timestamp_ntz, not_after timestamp_ntz,
    seen_at timestamp_ntz, ct_log string,
    batch_start timestamp_ntz, loaded_at timestamp_ntz, seen_date date
"""

ALERT_SCHEMA = """
    domain string, brand_name string, cert_sha256 string, issuer string, seen_at timestamp_ntz,
    not_before timestamp_ntz, tld string, edit_dist int, jw_sim int, attack_type string,
    threat_score int, severity string, batch_start timestamp_ntz, scored_at timestamp_ntz
"""


class Warehouse:
    """The directories and tables of one deployment. They are temporary if ``root`` is not set."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else ScratchSpace(spark, "warehouse").path
        self.entries = self.folder("entries")
        self.landing = self.folder("landing")
        self.partner_export = self.folder("partner_export")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        table = Table(
            self.spark, self.folder(name), df.schema.toNullable().toDDL(), partition_by
        )
        return table.read(table.replace(df))

    def read_entries(self) -> DataFrame:
        """Read all archived log entries."""
        reader = self.spark.read.schema(SCHEMAS["log_entries"])
        return reader.parquet(self.entries, recursiveFileLookup=True)

    @cached_property
    def cursors(self) -> Table:
        """The next entry index to read from each log."""
        return Table(self.spark, self.folder("cursors"), SCHEMAS["log_cursors"])

    @cached_property
    def raw(self) -> Table:
        """The full raw payload of every loaded message."""
        return Table(self.spark, self.folder("raw"), RAW_SCHEMA)

    @cached_property
    def domains(self) -> Table:
        """Domains found on certificates, partitioned by ``seen_date``."""
        return Table(
            self.spark, self.folder("domains"), DOMAIN_SCHEMA, partition_by="seen_date"
        )

    @cached_property
    def alerts(self) -> Table:
        """Rows from the domains table that impersonate a brand."""
        return Table(self.spark, self.folder("alerts"), ALERT_SCHEMA)
