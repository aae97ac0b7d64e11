"""Run the full pipeline as one batch job, from archived log entries to the partner export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mimicwatch.jobs.alerts import refresh_alerts
from mimicwatch.jobs.domains import build_domain_rows
from mimicwatch.jobs.export import DEFAULT_TLP_LABEL, validate_tlp_label, publish_feed
from mimicwatch.jobs.raw import parse_landing_lines
from mimicwatch.operators.decode import build_prefiltered_messages
from mimicwatch.operators.messages import extract_fields
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources import landing
from mimicwatch.sources.files import generate_unique_name
from mimicwatch.sources.warehouse import Warehouse


def land_archive(warehouse: Warehouse, entries: DataFrame, watchlist: Watchlist) -> str:
    """Write the archive's prefiltered messages to a new directory and return its path.

    It is separate from the collectors' landing directory, so streaming loads do not reingest them.
    """
    backfill_dir = warehouse.folder(f"backfills/{generate_unique_name()}")
    landing.write_message_batches(
        build_prefiltered_messages(entries, watchlist), backfill_dir
    )
    return backfill_dir


def rebuild_from_archive(
    warehouse: Warehouse,
    entries: DataFrame,
    watchlist: Watchlist,
    tlp: str = DEFAULT_TLP_LABEL,
) -> None:
    """Write landing files, the raw, domain and alert tables and the partner export.

    Each run loads only its own files and overwrites every table, so reruns create no duplicates.
    """
    validate_tlp_label(tlp)
    lines = landing.read_lines(
        warehouse.spark, land_archive(warehouse, entries, watchlist)
    )
    raw_snapshot = warehouse.raw.replace(parse_landing_lines(lines))
    certificates = extract_fields(warehouse.raw.read(raw_snapshot))
    warehouse.domains.replace(
        build_domain_rows(certificates), raw_version=raw_snapshot.version
    )
    refresh_alerts(warehouse, watchlist)
    publish_feed(warehouse.alerts.read(), warehouse.partner_export, tlp)
