"""Read planned index ranges from a Parquet archive of log entries instead of the live logs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from mimicwatch.operators.logs import filter_to_ranges

_MAX_RANGES = 1_000
_MAX_INTERVALS = 16


def read_archive(ranges: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries within the given index ranges.

    A cycle reads a small fraction of the archive, but the join condition cannot be pushed down to
    the scan. Filtering on a few intervals that cover the ranges lets it skip whole row groups.
    """
    non_empty_ranges = ranges.filter("start_index < end_index").select(
        "start_index", "end_index"
    )
    bounds = sorted(non_empty_ranges.take(_MAX_RANGES + 1))
    if len(bounds) <= _MAX_RANGES:
        group_size = math.ceil(len(bounds) / _MAX_INTERVALS) or 1
        groups = (
            zip(*bounds[i : i + group_size]) for i in range(0, len(bounds), group_size)
        )
        predicates = [
            f"entry_index >= {min(starts)} AND entry_index < {max(ends)}"
            for starts, ends in groups
        ]
        entries = entries.filter(" OR ".join(predicates) or "false")
    return filter_to_ranges(entries, ranges)
