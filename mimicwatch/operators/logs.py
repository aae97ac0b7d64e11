"""Select certificate transparency logs and track the read cursor of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.columns import contains_any
from mimicwatch.functions.json_values import as_string
from mimicwatch.operators.decode import ENTRY_COLUMNS
from mimicwatch.operators.messages import parse_json_documents
from mimicwatch.settings import Polling

# Subset of the public log list schema. Leaf fields stay variants so their types can be validated.
LOG_LIST_SCHEMA = """
    struct<operators: array<struct<logs: array<struct<
        description: variant, url: variant, state: map<string, variant>
    >>>>>
"""


def build_log_catalog(log_lists: DataFrame, polling: Polling = Polling()) -> DataFrame:
    """Return the usable high-volume logs of each downloaded list, numbered in document order."""

    def is_eligible(log: Column) -> Column:
        description = F.lower(as_string(log["description"]))
        return (
            F.map_contains_key(log["state"], "usable")
            & contains_any(description, polling.log_families)
            & as_string(log["url"]).isNotNull()
        )

    operators = F.try_variant_get("v", "$", LOG_LIST_SCHEMA)["operators"]
    eligible_logs = F.filter(F.flatten(F.array_compact(operators["logs"])), is_eligible)
    logs = parse_json_documents(log_lists, "body").select(
        "fetched_at", F.posexplode(eligible_logs).alias("offset", "log")
    )
    return logs.selectExpr(
        "fetched_at",
        "offset + 1 AS position",
        "string(log.description) AS log_name",
        "trim(TRAILING '/' FROM string(log.url)) || '/' AS log_url",
    )


def get_current_logs(catalog: DataFrame) -> DataFrame:
    """Return ``log_url``, ``position`` and ``log_name`` per log in the latest parseable list."""
    latest = catalog.filter(
        F.col("fetched_at") == catalog.agg(F.max("fetched_at")).scalar()
    )
    return latest.groupBy("log_url").agg(
        F.min("position").alias("position"),
        F.min_by("log_name", "position").alias("log_name"),
    )


def log_sizes(tree_heads: DataFrame) -> DataFrame:
    """Return the maximum ``tree_size`` of each reachable log, or null if it never reported one."""
    return (
        tree_heads.filter("reachable")
        .groupBy("log_url")
        .agg(F.max("tree_size").alias("tree_size"))
    )


def select_top_logs(
    candidates: DataFrame, tree_heads: DataFrame, polling: Polling = Polling()
) -> DataFrame:
    """Return the largest reachable logs from ``get_current_logs``, ranking a null size as zero."""
    sortable_logs = candidates.join(log_sizes(tree_heads), "log_url").selectExpr(
        "struct(-coalesce(tree_size, 0), position, log_url, log_name, tree_size) AS log"
    )
    top_logs = sortable_logs.orderBy("log").limit(polling.max_logs)
    ranked = top_logs.selectExpr(
        "posexplode(sort_array(collect_list(log))) AS (offset, log)"
    )
    return ranked.selectExpr(
        "offset + 1 AS size_rank", "log.log_url", "log.log_name", "log.tree_size"
    )


def start_index(polling: Polling) -> Column:
    """Return the first index to read: the cursor, else the backfill window's start, else null."""
    tree_size = F.col("tree_size")
    return F.coalesce(
        "next_index", tree_size - F.least(tree_size, F.lit(polling.backfill))
    )


def plan_ranges(
    logs: DataFrame,
    cursors: DataFrame,
    polling: Polling = Polling(),
    num_cycles: int = 1,
) -> DataFrame:
    """Add ``start_index`` and ``end_index``, the range to read in each log's next polling cycles.

    The end is exclusive. The range is empty for a log with an unknown size or no new entries.
    """
    start = F.col("start_index")
    backlog = F.greatest(F.col("tree_size") - start, F.lit(0))
    return (
        logs.join(cursors, "log_url", "left")
        .withColumn("start_index", start_index(polling))
        .withColumn(
            "end_index",
            start + F.least(backlog, F.lit(polling.entries_per_cycle * num_cycles)),
        )
        .drop("next_index")
    )


def filter_to_ranges(
    entries: DataFrame, ranges: DataFrame, end: str = "end_index"
) -> DataFrame:
    """Keep entries from their log's ``start_index`` up to, but excluding, the ``end`` column."""
    bounds = ranges.selectExpr(
        "log_url AS _log", "start_index AS _start", f"{end} AS _end"
    )
    in_range = F.expr("log_url = _log AND entry_index >= _start AND entry_index < _end")
    return entries.join(bounds, in_range, "left_semi")


def with_next_index(ranges: DataFrame, fetched_entries: DataFrame) -> DataFrame:
    """Add ``next_index``, the first index of each range missing from ``fetched_entries``.

    Ranges are fetched in parallel slices, so the results can have gaps, and the cursor must stop
    at the first one. That gap is the lowest unfetched index that either starts the range or follows
    a fetched index. Two aggregations find it without sorting a whole log in a single task.
    """
    index_flags = fetched_entries.selectExpr(
        "log_url",
        "stack(2, entry_index, true, entry_index + 1, false) AS (index, answered)",
    ).union(ranges.selectExpr("log_url", "start_index", "false"))
    indexes = index_flags.groupBy("log_url", "index").agg(
        F.bool_or("answered").alias("answered")
    )
    first_gaps = (
        indexes.filter("NOT answered")
        .groupBy("log_url")
        .agg(F.min("index").alias("next_index"))
    )
    return ranges.join(first_gaps, "log_url")


def moved_cursors(cursors: DataFrame, progress: DataFrame) -> DataFrame:
    """Merge ``progress`` into ``cursors``, keeping the highest ``next_index`` for each log."""
    positions = cursors.union(progress.select(cursors.columns)).filter(
        "next_index IS NOT NULL"
    )
    return positions.groupBy("log_url").agg(F.max("next_index").alias("next_index"))


def get_contiguous_entries(
    fetched_entries: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return the deduplicated entries before the first gap found by ``with_next_index``."""
    return (
        filter_to_ranges(fetched_entries, progress, end="next_index")
        .select(*ENTRY_COLUMNS)
        .distinct()
    )


def build_cycle_report(
    flagged_entries: DataFrame, progress: DataFrame, polling: Polling
) -> DataFrame:
    """Count entries ``seen`` and messages ``kept`` per log and ``cycle``, with the index range.

    ``flagged_entries`` has a ``kept`` flag for each entry received. A log with no entries is
    reported as a single empty cycle.
    """
    cycle_size = polling.entries_per_cycle
    cycle_entries = (
        flagged_entries.join(
            progress.select("log_url", "start_index", "next_index"), "log_url"
        )
        .selectExpr(
            "log_url",
            "start_index",
            f"(entry_index - start_index) div {cycle_size} AS cycle",
            "kept",
        )
        .union(progress.selectExpr("log_url", "start_index", "0", "NULL"))
    )
    cycle_counts = cycle_entries.groupBy("log_url", "start_index", "cycle").agg(
        F.count("kept").alias("seen"), F.count_if("kept").alias("kept")
    )
    cycle_start = F.col("start_index") + F.col("cycle") * cycle_size
    return cycle_counts.select(
        "cycle",
        "log_url",
        cycle_start.alias("start_index"),
        "seen",
        "kept",
        (cycle_start + F.col("seen")).alias("next_index"),
    )
