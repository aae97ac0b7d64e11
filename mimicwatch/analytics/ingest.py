"""Ingestion audits: which log entries are available, which were fetched, and which were dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.operators.decode import (
    ENTRY_KEY,
    X509_ENTRY_TYPE,
    with_certificate_fields,
    with_prefilter_flag,
)
from mimicwatch.operators.logs import start_index
from mimicwatch.operators.messages import extract_fields, parse_json_documents
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.settings import Polling
from mimicwatch.sources.scratch import materialize

INDEXES_PER_BLOCK = 65_536


def ingest_stats(entries: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Count the distinct entries passing each collector stage; a null ``log_url`` is the total."""
    stages = {
        "seen": "true",
        "decoded": "der IS NOT NULL",
        "parsed": "serial IS NOT NULL",
        "named": "size(all_domains) > 0",
        "kept": "kept",
    }
    stage_flags = with_prefilter_flag(entries, watchlist).selectExpr(
        *ENTRY_KEY, *[f"{condition} AS {stage}" for stage, condition in stages.items()]
    )
    per_log = (
        stage_flags.distinct()
        .groupBy("log_url")
        .agg(*[F.count_if(s).alias(s) for s in stages])
    )
    zero_total = entries.sparkSession.range(1).selectExpr("NULL", *["0"] * len(stages))
    with_total_rows = per_log.selectExpr(
        "explode(array(log_url, NULL)) AS log_url", *stages
    ).union(zero_total)
    counts = with_total_rows.groupBy("log_url").agg(
        *[F.sum(stage).alias(stage) for stage in stages]
    )
    return counts.withColumn("kept_share", F.try_divide("kept", "seen"))


def log_backlog(
    tree_heads: DataFrame, cursors: DataFrame, polling: Polling = Polling()
) -> DataFrame:
    """Compute each log's failed poll count and the collector's backlog in entries and cycles."""
    tree_size = F.when(F.col("reachable"), F.col("tree_size"))
    poll_stats = tree_heads.groupBy("log_url").agg(
        F.count("*").alias("polls"),
        F.count_if(tree_size.isNull()).alias("failed_polls"),
        F.max(tree_size).alias("tree_size"),
    )
    backlog = F.col("tree_size") - F.least("tree_size", start_index(polling))
    per_cycle = polling.entries_per_cycle
    return (
        poll_stats.join(cursors, "log_url", "full")
        .fillna(0, ["polls", "failed_polls"])
        .withColumn("backlog", backlog)
        .withColumn(
            "cycles_needed", F.expr(f"(backlog + {per_cycle - 1}) div {per_cycle}")
        )
    )


def log_index_gaps(
    entries: DataFrame, block_size: int = INDEXES_PER_BLOCK
) -> DataFrame:
    """Return the index ranges missing between each log's stored entries, for backfilling.

    To avoid sorting a whole log in one task, gaps are found within fixed-size index blocks and then
    between blocks.
    """
    blocks = entries.groupBy("log_url", F.expr(f"entry_index div {block_size}")).agg(
        F.sort_array(F.collect_set("entry_index")).alias("present")
    )
    intra_block_pairs = blocks.selectExpr(
        "log_url",
        "inline(arrays_zip(present, slice(present, 2, size(present)))) AS (before, after)",
    )
    block_bounds = blocks.selectExpr(
        "log_url", "present[0] AS first", "element_at(present, -1) AS last"
    )
    log_window = Window.partitionBy("log_url").orderBy("first")
    inter_block_pairs = block_bounds.select(
        "log_url", F.lag("last").over(log_window), "first"
    )
    index_ranges = intra_block_pairs.union(inter_block_pairs).selectExpr(
        "log_url",
        "before + 1 AS start_index",
        "after AS end_index",
        "after - before - 1 AS missing",
    )
    return index_ranges.filter("missing > 0")


def precertificate_pairs(entries: DataFrame) -> DataFrame:
    """Match each precertificate with its final certificate, by issuer and serial number."""
    parsed = with_certificate_fields(entries).filter("serial IS NOT NULL")
    distinct_entries = parsed.select(
        *ENTRY_KEY, "issuer", "serial", "entry_type", "ts_ms", "sha256"
    ).distinct()
    is_final = F.col("entry_type") == X509_ENTRY_TYPE
    sighting = F.struct("ts_ms", "sha256")
    earliest = distinct_entries.groupBy("issuer", "serial").agg(
        F.count("*").alias("sightings"),
        F.min(F.when(~is_final, sighting)).alias("precert"),
        F.min(F.when(is_final, sighting)).alias("final"),
    )
    return earliest.selectExpr(
        "issuer",
        "serial",
        "sightings",
        "precert.sha256 AS precert_sha256",
        "precert.ts_ms AS precert_ms",
        "final.sha256 AS final_sha256",
        "final.ts_ms AS final_ms",
        "final.ts_ms - precert.ts_ms AS delay_ms",
    )


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Count the loaded, blank and malformed lines in each landing file.

    Also counts the loaded lines that have no domains or that duplicate an earlier line.
    """
    is_loaded = F.col("loaded")
    is_blank = F.col("blank")
    parsed = parse_json_documents(lines, "line").withColumn(
        "loaded", F.col("v").isNotNull()
    )
    classified = materialize(
        extract_fields(parsed).select(
            "file_name",
            "line_no",
            "landed_at",
            "loaded",
            F.col("line").rlike(r"\A[ \t]*\z").alias("blank"),
            F.expr(
                "loaded AND coalesce(size(array_compact(all_domains)), 0) <= 0 AS nameless"
            ),
            F.unhex(F.sha2("line", 256)).alias("digest"),
        )
    )
    is_malformed = ~is_loaded & ~is_blank
    file_stats = classified.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_blank).alias("blank_lines"),
        F.count_if(is_loaded).alias("loaded_lines"),
        F.count_if(is_malformed).alias("bad_lines"),
        F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
        F.count_if("nameless").alias("nameless_lines"),
    )
    # Every occurrence of a line after the first counts as resent. Subtracting the first
    # occurrences from the loaded count avoids a join on the duplicates.
    first_occurrences = (
        classified.filter(is_loaded)
        .groupBy("digest")
        .agg(F.min(F.struct("landed_at", "file_name"))["file_name"].alias("file_name"))
    )
    return (
        file_stats.join(
            first_occurrences.groupBy("file_name").count(), "file_name", "left"
        )
        .withColumn("resent_lines", F.expr("loaded_lines - coalesce(count, 0)"))
        .drop("count")
    )
