"""Write to the domain table, using plain appends or upserts that enforce key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.functions.times import MINUTE, period_start, utc_now
from mimicwatch.operators.domains import (
    DOMAIN_KEY,
    dedup_domains,
    normalize_domains,
    sighting_order,
)
from mimicwatch.operators.keys import semi_join, lookup_join
from mimicwatch.operators.messages import extract_fields
from mimicwatch.sources.scratch import ScratchSpace, materialize
from mimicwatch.sources.store import Table, format_partition_value
from mimicwatch.sources.warehouse import Warehouse


def build_domain_rows(certificates: DataFrame) -> DataFrame:
    """Build deduplicated domain table rows, treating the certificates as a single batch."""
    deduped_df = dedup_domains(normalize_domains(certificates))
    return _with_load_columns(
        deduped_df.withColumn("batch_start", F.lit(None).cast("timestamp_ntz"))
    )


def build_batched_domain_rows(
    certificates: DataFrame, arrival_col: str, period_seconds: int
) -> DataFrame:
    """Like ``build_domain_rows``, but deduplicate per ``period_seconds`` window of ``arrival_col``.

    Batch boundaries come from the data rather than from trigger timing, so a job that catches up
    on many periods at once writes the same rows as one that never fell behind.
    """
    batched_df = certificates.withColumn(
        "batch_start", period_start(F.col(arrival_col), period_seconds)
    )
    sightings = normalize_domains(batched_df, carry=["batch_start"])
    return _with_load_columns(dedup_domains(sightings, within=["batch_start"]))


def write_domain_batches(
    table: Table,
    domains_df: DataFrame,
    arrivals_df: DataFrame,
    period_seconds: int,
    **notes,
) -> None:
    """Write the output of ``build_batched_domain_rows`` to the table.

    ``arrivals_df`` has a single column with the arrival times of the input. Rows are normally
    appended. If they fall in a period that is already stored, they are merged with that period's
    rows, so a batch split across triggers is still deduplicated as one batch.
    """
    period_bounds = (
        period_start(agg_fn(arrivals_df.columns[0]), period_seconds)
        for agg_fn in (F.min, F.max)
    )
    min_period, max_period = arrivals_df.agg(
        *(bound.cast("string") for bound in period_bounds)
    ).first()
    snapshot = table.head()
    watermark = snapshot.notes.get("newest_period")
    base_version = snapshot.notes.get("opened_after", -1)
    if max_period is not None and (watermark is None or max_period > watermark):
        notes |= {"newest_period": max_period, "opened_after": snapshot.version}
    if min_period is None or watermark is None or min_period > watermark:
        table.append(domains_df, **notes)
        return
    key = (*DOMAIN_KEY, "batch_start")
    # Triggers usually split only the latest period, so reading the last few versions is enough.
    existing_df = table.read(
        snapshot, after=base_version if min_period == watermark else -1
    )
    overlap_df = existing_df.filter(
        F.col("batch_start") >= F.lit(min_period).cast("timestamp_ntz")
    )
    with ScratchSpace(table.spark, "merge") as scratch:
        _apply_merge_changes(
            table,
            _compute_merge_changes(overlap_df, domains_df, key, scratch),
            key,
            **notes,
        )


def refresh_domains(warehouse: Warehouse) -> None:
    """Load domains from unprocessed raw rows, deduplicated per minute of ``landed_at``."""
    raw_snapshot = warehouse.raw.head()
    last_processed_version = warehouse.domains.head().notes.get("raw_version", -1)
    if raw_snapshot.version > last_processed_version:
        raw_df = warehouse.raw.read(raw_snapshot, after=last_processed_version)
        domains_df = build_batched_domain_rows(
            extract_fields(raw_df), "landed_at", MINUTE
        )
        arrivals_df = raw_df.select("landed_at")
        write_domain_batches(
            warehouse.domains,
            domains_df,
            arrivals_df,
            MINUTE,
            raw_version=raw_snapshot.version,
        )


def merge_domains(table: Table, source_df: DataFrame) -> DataFrame:
    """Upsert the output of ``build_domain_rows``, keeping the earliest sighting for each key.

    A single commit appends the new rows and rewrites only date partitions with superseded rows.
    Returns the keys that changed, with an ``outcome`` of 'inserted' or 'replaced'.
    """
    with ScratchSpace(table.spark, "merge") as scratch:
        changes_df = _compute_merge_changes(
            table.read(), source_df, DOMAIN_KEY, scratch
        )
        if not changes_df.isEmpty():
            _apply_merge_changes(table, changes_df, DOMAIN_KEY)
        outcome = F.when(F.col("contenders") > 1, "replaced").otherwise("inserted")
        return materialize(
            changes_df.filter("is_new").select(*DOMAIN_KEY, outcome.alias("outcome"))
        )


def _compute_merge_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the source rows to insert (``is_new``) and the target rows they supersede."""
    source_df = scratch.keep(source_df).withColumn("is_new", F.lit(True))
    candidates_df = (
        semi_join(target_df, source_df, key)
        .withColumn("is_new", F.lit(False))
        .unionByName(source_df)
    )
    key_window = Window.partitionBy(*key).orderBy(*sighting_order(), "is_new")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "new_wins": F.first("is_new").over(full_window),
        "contenders": F.count("*").over(full_window),
    }
    return scratch.keep(candidates_df.withColumns(window_columns).filter("new_wins"))


def _apply_merge_changes(
    table: Table, changes_df: DataFrame, key: Sequence[str], **notes
) -> None:
    deletes_df = changes_df.filter("NOT is_new")
    partition_value = format_partition_value("seen_date")
    affected_dates = deletes_df.agg(F.collect_set(partition_value)).first()[0]
    retained_df = lookup_join(
        table.read().filter(partition_value.isin(affected_dates)),
        deletes_df.select(*key),
        key,
        "left_anti",
    )
    inserts_df = changes_df.filter("is_new").select(retained_df.columns)
    table.append(retained_df.union(inserts_df), replacing=affected_dates, **notes)


def _with_load_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"loaded_at": utc_now(), "seen_date": F.to_date("seen_at")})
