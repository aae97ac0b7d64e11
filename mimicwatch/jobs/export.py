"""The export for outside partners: serious indicators only, under a sharing label.

An export is a folder of plain Parquet files with fixed, numbered names. A new one is computed
elsewhere, and then written into those files; any that it does not need are left without rows. So no
withdrawn indicator stays readable, and nothing else in the folder is ever touched or removed.
"""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.operators.governance import Reader, build_ioc_feed
from mimicwatch.sources.files import Location, ManagedFolder
from mimicwatch.sources.store import Table

# Traffic Light Protocol labels, from least to most restrictive.
TLP_LABELS = ("CLEAR", "GREEN", "AMBER", "RED")
DEFAULT_TLP_LABEL = "AMBER"

EXPORT_SCHEMA = """
    domain string, brand_name string, attack_type string, threat_score int, severity string,
    seen_at timestamp_ntz, tlp string
"""
# Records the TLP label and the number of active files. It is empty during a full overwrite.
MANIFEST_FILE_NAME = "_mimicwatch-feed.json"
_FILE_NAME_TEMPLATE = "mimicwatch-feed-{:06}.parquet"


def validate_tlp_label(tlp: str) -> None:
    if tlp not in TLP_LABELS:
        raise ValueError(
            f"the sharing label must be one of {', '.join(TLP_LABELS)}: {tlp!r}"
        )


def publish_feed(
    alerts: DataFrame, export_dir: str, tlp: str = DEFAULT_TLP_LABEL
) -> None:
    """Overwrite the export in ``export_dir`` with the IOC feed for external readers.

    The label is stored as a column, so it stays with the data when someone copies a single file.
    """
    _write_feed_files(alerts, export_dir, {"tlp": tlp})


def refresh_feed(alerts: Table, export_dir: str, tlp: str = DEFAULT_TLP_LABEL) -> None:
    """Sync the export with the alert table, incrementally where possible.

    Append-only changes are written as additional files. After a crash at any point, the next
    refresh rewrites the same files, so no rows are lost or duplicated.
    """
    snapshot = alerts.head()
    manifest = _read_manifest(alerts.spark, export_dir)
    metadata = {"tlp": tlp, "alerts_version": snapshot.version}
    exported_version = (
        manifest.get("alerts_version") if manifest.get("tlp") == tlp else None
    )
    if (
        exported_version is None
        or exported_version > snapshot.version
        or snapshot.replaced_since(exported_version)
    ):
        _write_feed_files(alerts.read(snapshot), export_dir, metadata)
    elif exported_version < snapshot.version:
        _write_feed_files(
            alerts.read(snapshot, after=exported_version),
            export_dir,
            metadata,
            first_file=manifest["files"],
        )


def read_feed(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read every Parquet file in the export directory, as a partner would."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(
        export_dir, pathGlobFilter="*.parquet"
    )


def _read_manifest(spark: SparkSession, export_dir: str) -> dict:
    manifest_file = Location(spark, f"{export_dir}/{MANIFEST_FILE_NAME}")
    with suppress(json.JSONDecodeError):
        return json.loads(manifest_file.read_text() if manifest_file.exists() else "")
    return {}


def _write_feed_files(
    alerts: DataFrame, export_dir: str, metadata: dict, first_file: int = 0
) -> None:
    """Write the feed for ``alerts`` to the numbered files, starting at index ``first_file``."""
    validate_tlp_label(metadata["tlp"])
    spark = alerts.sparkSession
    feed_df = build_ioc_feed(alerts, Reader()).withColumn("tlp", F.lit(metadata["tlp"]))
    manifest_file = Location(spark, f"{export_dir}/{MANIFEST_FILE_NAME}")
    staging = ManagedFolder(spark, export_dir, "_staging")

    def write_to_staging(df: DataFrame, name: str) -> list[Location]:
        df.write.parquet(f"{staging.path}/{name}")
        return Location(spark, f"{staging.path}/{name}").files("part-")

    def get_feed_file(index: int) -> Location:
        return Location(spark, f"{export_dir}/{_FILE_NAME_TEMPLATE.format(index)}")

    try:
        part_files = write_to_staging(feed_df, "rows")
        if not first_file:
            manifest_file.write_text("")
        for index, part_file in enumerate(part_files, first_file):
            if get_feed_file(index).exists():
                part_file.copy_into(get_feed_file(index))
            else:
                part_file.rename(get_feed_file(index).uri)
        active_count = stale_index = first_file + len(part_files)
        if get_feed_file(stale_index).exists():
            (empty_file,) = write_to_staging(feed_df.limit(0), "none")
            while (stale_file := get_feed_file(stale_index)).exists():
                if stale_file.size() != empty_file.size():
                    empty_file.copy_into(stale_file)
                stale_index += 1
        manifest_file.write_text(json.dumps({**metadata, "files": active_count}))
    finally:
        staging.remove()
