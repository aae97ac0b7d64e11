"""Store the watchlist as flat tables for ad hoc queries and downstream tools."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.watchlist import (
    Watchlist,
    flatten_allowlist,
    extract_prefilter_tokens,
)
from mimicwatch.sources.warehouse import Warehouse


class WatchlistTables(NamedTuple):
    brands: DataFrame
    allowlist: DataFrame
    prefilter_tokens: DataFrame
    lure_words: DataFrame


def store_watchlist(warehouse: Warehouse, watchlist: Watchlist) -> WatchlistTables:
    """Overwrite all four watchlist tables and return them as stored."""
    spark, brands = warehouse.spark, watchlist.brands
    lure_words = F.lit(list(watchlist.rules.lure_words)).cast("array<string>")
    tables = WatchlistTables(
        brands,
        flatten_allowlist(brands).distinct(),
        extract_prefilter_tokens(brands).distinct(),
        spark.tvf.explode(F.array_distinct(lure_words)).toDF("word"),
    )
    named_tables = tables._asdict().items()
    return WatchlistTables(
        *[warehouse.store(f"watchlist/{name}", df) for name, df in named_tables]
    )
