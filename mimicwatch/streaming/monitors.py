"""Windowed monitors over a stream of flattened messages: alert rates, attack waves and log health.

CT logs deliver some entries months late, and those must still be counted, so there is no watermark.
State is a few aggregates per time window and brand or log, so it does not grow with traffic.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mimicwatch.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from mimicwatch.operators.domains import normalize_domains
from mimicwatch.operators.messages import typed_fields
from mimicwatch.operators.prefilter import with_suspect_hits
from mimicwatch.operators.scoring import alerts
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.store import Table
from mimicwatch.sources.warehouse import Warehouse
from mimicwatch.streaming.indicators import (
    UPDATE_INTERVAL,
    StreamingAggregation,
    aggregate_alert_sightings,
)
from mimicwatch.streaming.triggers import for_each_batch

LATENESS_THRESHOLD = HOUR
SESSION_GAP = 30 * MINUTE

logger = logging.getLogger(__name__)


class AlertRates(StreamingAggregation):
    """Alert counts per brand over one-hour windows that slide every 15 minutes."""

    name = "alert_rates"
    keys = ("window_start", "brand_name")
    schema = """
        window_start timestamp_ntz, brand_name string, hits bigint, critical_hits bigint,
        max_score int
    """

    def bucket(self) -> Column:
        return _week_start("window_start")

    def aggregate(self, messages: DataFrame) -> DataFrame:
        hits = alerts(normalize_domains(typed_fields(messages)), self.watchlist)
        rates = hits.groupBy(
            F.window("seen_at", "1 hour", "15 minutes"), "brand_name"
        ).agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("severity") == "CRITICAL").alias("critical_hits"),
            F.max("threat_score").alias("max_score"),
        )
        return rates.withColumn("window_start", F.col("window.start")).drop("window")


class LogHeartbeat(StreamingAggregation):
    """Message counts per CT log and arrival hour: total, kept by the prefilter, undated, late."""

    name = "log_heartbeat"
    keys = ("log_name", "hour_start")
    schema = """
        log_name string, hour_start timestamp_ntz, messages bigint, kept bigint, undated bigint,
        late bigint
    """

    def bucket(self) -> Column:
        return _week_start("hour_start")

    def aggregate(self, messages: DataFrame) -> DataFrame:
        seen_at = F.col("seen_at")
        received_at = F.col("received_at")
        grouped = typed_fields(with_suspect_hits(messages, self.watchlist)).groupBy(
            F.col("ct_log").alias("log_name"),
            period_start(received_at, HOUR).alias("hour_start"),
        )
        return grouped.agg(
            F.count("*").alias("messages"),
            F.count_if(F.size("hits") > 0).alias("kept"),
            F.count_if(seen_at.isNull()).alias("undated"),
            F.count_if(
                seconds_between(seen_at, received_at) > LATENESS_THRESHOLD
            ).alias("late"),
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        super().store(updates, batch_id)
        if logger.isEnabledFor(logging.INFO):
            logger.info("totals after batch %d: %s", batch_id, self.totals())

    def totals(self) -> dict[str, int]:
        """Return the running totals across all logs and hours."""
        count_cols = ("messages", "kept", "undated", "late")
        sums = self.read().groupBy().sum(*count_cols).first()
        return {name: total or 0 for name, total in zip(count_cols, sums)}


class AlertWaves:
    """Alerts per brand, sessionized into waves with a 30-minute inactivity gap.

    A session window would put all of a brand's domains in a single task's state. Instead, hits are
    stored per domain and 30-minute slot. Hits in the same slot always belong to the same wave, so
    slots are sessionized at read time, and a late hit can merge two waves without special handling.
    """

    SCHEMA = """
        brand_name string, slot bigint, domain string, hits bigint, first_seen_at timestamp_ntz,
        last_seen_at timestamp_ntz, max_score int
    """
    _TOTALS = (
        "min(first_seen_at) AS first_seen_at",
        "max(last_seen_at) AS last_seen_at",
        "sum(hits) AS hits",
        "max(max_score) AS max_score",
    )

    def __init__(self, warehouse: Warehouse, watchlist: Watchlist):
        self._watchlist = watchlist
        table_path = warehouse.folder("alert_slots")
        self._slots = Table(warehouse.spark, table_path, self.SCHEMA)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = period_number(F.col("seen_at"), SESSION_GAP).alias("slot")
        hits = aggregate_alert_sightings(batch_df, self._watchlist, slot).filter(
            "first_seen_at IS NOT NULL"
        )
        self._slots.append_batch(
            hits.withColumnRenamed("threat_score", "max_score"), batch_id
        )

    def start(
        self, messages: DataFrame, every: str | None = UPDATE_INTERVAL
    ) -> StreamingQuery:
        return for_each_batch(messages, self.update, self._slots.checkpoint, every)

    def read(self) -> DataFrame:
        """Return all waves, including those still in progress."""
        slot_hits = self._slots.read()
        brand_window = Window.partitionBy("brand_name").orderBy("slot")
        gap_seconds = seconds_between(
            F.lag("last_seen_at").over(brand_window), F.col("first_seen_at")
        )
        slot_to_wave = (
            slot_hits.groupBy("brand_name", "slot")
            .agg(*map(F.expr, self._TOTALS))
            .withColumn("opens_wave", gap_seconds > SESSION_GAP)
            .select(
                "brand_name",
                "slot",
                F.count_if("opens_wave").over(brand_window).alias("wave"),
            )
        )
        waves = slot_hits.join(slot_to_wave, ["brand_name", "slot"]).groupBy(
            "brand_name", "wave"
        )
        return waves.agg(
            *map(F.expr, self._TOTALS), F.count_distinct("domain").alias("domains")
        ).select(
            "brand_name",
            "first_seen_at",
            "last_seen_at",
            "hits",
            "domains",
            "max_score",
        )


def _week_start(timestamp_col: str) -> Column:
    return F.unix_date(F.trunc(F.to_date(timestamp_col), "week"))
