"""Build and incrementally refresh the alert table."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.times import utc_now
from mimicwatch.operators.scoring import alerts, first_alerts
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.store import format_partition_value
from mimicwatch.sources.warehouse import Warehouse


class RefreshResult(Enum):
    """The kind of update that a refresh performed."""

    NOTHING = "nothing had changed"
    APPENDED = "scored the new domain rows"
    PATCHED = "scored the new domain rows and the rewritten dates"
    REBUILT = "scored all domain rows"


def build_alerts(
    warehouse: Warehouse, sightings: DataFrame, watchlist: Watchlist
) -> None:
    """Overwrite the alert table directly from sightings, without storing benign domains."""
    audit_columns = {
        "batch_start": F.lit(None).cast("timestamp_ntz"),
        "scored_at": utc_now(),
    }
    alerts_df = first_alerts(sightings, watchlist).withColumns(audit_columns)
    warehouse.alerts.replace(
        alerts_df, watchlist=watchlist.scoring_digest, domains_version=None
    )


def refresh_alerts(warehouse: Warehouse, watchlist: Watchlist) -> RefreshResult:
    """Sync the alert table with the scored domain table, incrementally where possible.

    Each commit records the watchlist digest and the domain table version it was computed from.
    Only domain rows written after that version are scored. A watchlist change triggers a full
    rebuild, and readers see the previous alerts until it commits.
    """
    domains_snapshot = warehouse.domains.head()
    metadata = warehouse.alerts.head().notes
    last_scored_version = metadata.get("domains_version")
    lineage = {
        "watchlist": watchlist.scoring_digest,
        "domains_version": domains_snapshot.version,
    }

    def score_domains(domains_df: DataFrame) -> DataFrame:
        alerts_df = alerts(domains_df, watchlist).withColumn("scored_at", utc_now())
        # Alerts are sparse, so without a rebalance every scan task would write a tiny file.
        return alerts_df.hint("rebalance")

    if (
        last_scored_version is None
        or metadata["watchlist"] != watchlist.scoring_digest
        or domains_snapshot.replaced_since(last_scored_version)
    ):
        warehouse.alerts.replace(
            score_domains(warehouse.domains.read(domains_snapshot)), **lineage
        )
        return RefreshResult.REBUILT
    if domains_snapshot.version == last_scored_version:
        return RefreshResult.NOTHING
    new_df = score_domains(
        warehouse.domains.read(domains_snapshot, after=last_scored_version)
    )
    if overwritten_dates := domains_snapshot.partitions_replaced_since(
        last_scored_version
    ):
        existing_df = warehouse.alerts.read().withColumn(
            "seen_date", F.to_date("seen_at")
        )
        retained_df = existing_df.filter(
            ~format_partition_value("seen_date").isin(overwritten_dates)
        )
        warehouse.alerts.replace(
            retained_df.union(new_df.select(retained_df.columns)), **lineage
        )
        return RefreshResult.PATCHED
    warehouse.alerts.append(new_df, **lineage)
    return RefreshResult.APPENDED
