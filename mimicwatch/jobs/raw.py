"""Prepare landed data for the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mimicwatch.operators.messages import build_raw_rows


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Parse lines from landing files into raw table rows with ``build_raw_rows``.

    Gzip files are not splittable, and most are tiny. Rebalancing first lets many tasks parse one
    huge file, and keeps thousands of small inputs from producing as many small Parquet files.
    """
    return build_raw_rows(lines.hint("rebalance"))
