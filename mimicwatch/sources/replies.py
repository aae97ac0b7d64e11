"""A directory of saved ``get-entries`` replies, used in place of the live logs when offline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.logs import filter_to_ranges

# One reply per line: the log's JSON response body plus the request parameters.
REPLY_SCHEMA = """
    log_url string, log_name string, start bigint,
    entries array<struct<leaf_input: string, extra_data: string>>, block string
"""
ENTRIES_PER_REPLY = 32
# Each log has one partition directory per block of this many indexes.
ENTRIES_PER_BLOCK = 1 << 16


def save_replies(
    entries: DataFrame, replies_dir: str, page_size: int = ENTRIES_PER_REPLY
) -> None:
    """Append entries to ``replies_dir`` as replies, each covering a run of consecutive indexes.

    As with real logs, a reply ends at a multiple of ``page_size``, so it may hold fewer entries
    than requested. Pagination also distributes a large log across many tasks.
    """
    page_keys = ["log_url", "log_name", "block", "page"]
    pages = (
        entries.withColumn("page", F.expr(f"entry_index div {page_size}"))
        .withColumn("block", _block_key(F.expr(f"entry_index div {ENTRIES_PER_BLOCK}")))
        .groupBy(page_keys)
        .agg(
            F.collect_set(F.struct("entry_index", "leaf_input", "extra_data")).alias(
                "rows"
            )
        )
    )
    # Gaps and islands: entry_index - position is constant within a run of consecutive indexes.
    runs = (
        pages.select(
            *page_keys, F.posexplode(F.sort_array("rows")).alias("position", "row")
        )
        .groupBy(*page_keys, F.expr("row.entry_index - position"))
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    replies = runs.selectExpr(
        "log_url",
        "log_name",
        "rows[0].entry_index AS start",
        "transform(rows, row -> struct(row.leaf_input, row.extra_data)) AS entries",
        "block",
    )
    writer = replies.hint("rebalance", "block").write.partitionBy("block")
    writer.json(replies_dir, mode="append", compression="gzip")


def read_replies(ranges: DataFrame, replies_dir: str) -> DataFrame:
    """Read the saved entries in the given index ranges. Entries that were never saved are omitted.

    Partition pruning limits the scan to overlapping blocks: at most two per log for one cycle.
    """
    bounds = (
        F.expr(f"{bound} div {ENTRIES_PER_BLOCK}")
        for bound in ("start_index", "(end_index - 1)")
    )
    blocks_df = ranges.filter("start_index < end_index").withColumn(
        "n", F.explode(F.sequence(*bounds))
    )
    blocks = [block for (block,) in blocks_df.select(_block_key(F.col("n"))).collect()]
    replies = ranges.sparkSession.read.json(replies_dir, REPLY_SCHEMA).filter(
        F.col("block").isin(blocks)
    )
    exploded = replies.select("*", F.posexplode("entries").alias("offset", "entry"))
    entries = exploded.selectExpr(
        "log_url", "start + offset AS entry_index", "log_name", "entry.*"
    )
    return filter_to_ranges(entries, ranges)


def _block_key(block_number: Column) -> Column:
    return F.concat_ws("-", F.md5("log_url"), block_number)
