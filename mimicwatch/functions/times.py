"""UTC time arithmetic on ``TIMESTAMP_NTZ`` columns.

Built-ins such as ``timestamp_seconds``, ``date_trunc`` and ``timestamp_diff`` depend on the
session time zone. These helpers do not, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mimicwatch.functions.columns import cached_expression

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


@cached_expression
def from_epoch_seconds(column: str) -> Column:
    """Convert epoch seconds to a timestamp, rounding half away from zero to whole seconds.

    Returns null for NaN or values outside years 1-9999.
    """
    seconds = F.col(column).cast("double")
    # Exact, and much cheaper than ``round``, which builds a decimal for every value.
    rounded = (seconds * 2).cast("bigint") - seconds.cast("bigint")
    in_range = (seconds > _MIN_EPOCH_SECONDS - 0.5) & (
        seconds < _MAX_EPOCH_SECONDS + 0.5
    )
    return F.when(in_range, F.timestamp_add("SECOND", rounded, _epoch()))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a whole-second timestamp to epoch seconds."""
    return (timestamp - _epoch()).cast("bigint")


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return F.floor(seconds_between(_epoch(), timestamp) / period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its fixed-length period."""
    return F.timestamp_add(
        "SECOND", period_number(timestamp, period_seconds) * period_seconds, _epoch()
    )


def as_utc(timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def utc_now() -> Column:
    """Return the start time of the current query or micro-batch, in UTC."""
    return as_utc(F.current_timestamp())
