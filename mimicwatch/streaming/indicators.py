"""Indicator tables for alerting domains, updated from a stream of flattened messages.

These results must include arbitrarily late messages, so there is no watermark. Aggregation state
lives in Spark's state store, where each micro-batch looks up only its own keys. Updated rows are
then written to a table, reading and overwriting only the affected buckets.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mimicwatch.functions.times import HOUR, seconds_between
from mimicwatch.operators.domains import (
    earliest_sighting,
    normalize_domains,
    sighting_order,
)
from mimicwatch.operators.keys import semi_join, first_per_key, lookup_join
from mimicwatch.operators.labels import filter_decisive_verdicts
from mimicwatch.operators.messages import typed_fields
from mimicwatch.operators.scoring import (
    ALERT_KEY,
    PAIR_COLUMNS,
    PAIR_KEY,
    QUEUE_COLUMNS,
    alerts,
    find_candidate_pairs,
    is_serious,
    get_latest_alerts,
    score,
)
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.scratch import ScratchSpace
from mimicwatch.sources.store import KeyedTable, Table
from mimicwatch.sources.warehouse import Warehouse
from mimicwatch.streaming.triggers import for_each_batch

UPDATE_INTERVAL = "1 minute"
VERDICT_WINDOW = 48 * HOUR
_RATING_COLUMNS = ("attack_type", "threat_score", "severity")


class StreamingAggregation(ABC):
    """A streaming aggregation whose updated rows are upserted into a table.

    Rows hold running totals rather than increments, so writes are idempotent.
    """

    name: str
    keys: tuple[str, ...]
    schema: str

    def __init__(self, warehouse: Warehouse, watchlist: Watchlist):
        self.watchlist = watchlist
        table_path = warehouse.folder(self.name)
        self.table = KeyedTable(
            warehouse.spark, table_path, self.schema, self.keys, self.bucket()
        )

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Build the stateful aggregation over a stream of messages."""

    def bucket(self) -> Column | None:
        """Return an optional bucket expression that co-locates keys usually updated together."""
        return None

    def store(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates)

    def start(
        self, messages: DataFrame, every: str | None = UPDATE_INTERVAL
    ) -> StreamingQuery:
        aggregated = self.aggregate(messages)
        return for_each_batch(
            aggregated, self.store, self.table.checkpoint, every, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class TriageQueue(StreamingAggregation):
    """The analyst triage queue. State is the earliest sighting per alerting domain and certificate.

    An updated certificate only needs to be compared with the one currently queued. The pair's other
    certificates are re-ranked only if a late sighting moves the queued one's ``seen_at`` earlier;
    all updates are appended to a log table for that case.
    """

    name = "triage_queue"
    keys = PAIR_KEY
    schema = """
        severity string, attack_type string, domain string, brand_name string, threat_score int,
        issuer string, seen_at timestamp_ntz, cert_sha256 string, is_wildcard boolean,
        ct_log string, not_before timestamp_ntz, not_after timestamp_ntz, tld string
    """

    def __init__(self, warehouse: Warehouse, watchlist: Watchlist):
        super().__init__(warehouse, watchlist)
        self._log = Table(
            warehouse.spark, warehouse.folder("triage_sightings"), self.schema
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        grouped = _get_alert_sightings(messages, self.watchlist).groupBy(
            *ALERT_KEY, *_RATING_COLUMNS
        )
        return grouped.agg(earliest_sighting().alias("first")).select("*", "first.*")

    def store(self, updates: DataFrame, batch_id: int) -> None:
        with ScratchSpace(updates.sparkSession) as scratch:
            updates = self._log.written_by(
                self._log.append_batch(scratch.keep(updates), batch_id)
            )
            queued = scratch.keep(self.table.rows_for(updates))
            new_times = updates.selectExpr(*ALERT_KEY, "seen_at AS new_time")
            backdated = lookup_join(queued, new_times, ALERT_KEY).filter(
                "new_time < seen_at"
            )
            candidates = queued.union(updates)
            if not backdated.isEmpty():
                candidates = candidates.union(
                    semi_join(self._log.read(), backdated, PAIR_KEY)
                )
            self.table.upsert(
                get_latest_alerts(
                    first_per_key(candidates, ALERT_KEY, sighting_order())
                )
            )

    def read(self) -> DataFrame:
        return super().read().select(*QUEUE_COLUMNS)


class IndicatorHistory(StreamingAggregation):
    """First and last sighting, and distinct certificate and CT log counts, per alerting pair.

    Distinct counts use streaming deduplication: each certificate and log of a pair is a separate
    state key, counted the first time it appears.
    """

    name = "indicator_history"
    keys = PAIR_KEY
    schema = """
        domain string, brand_name string, hits bigint, certificates bigint, logs bigint,
        first_seen_at timestamp_ntz, last_seen_at timestamp_ntz
    """

    def aggregate(self, messages: DataFrame) -> DataFrame:
        hits = _get_alert_sightings(messages, self.watchlist)
        unpivot_expr = (
            "stack(2, 'certificates', cert_sha256, 'logs', ct_log) AS (kind, member)"
        )
        distinct_members = (
            hits.selectExpr(*PAIR_KEY, unpivot_expr)
            .filter("member IS NOT NULL")
            .dropDuplicates()
        )
        events = hits.selectExpr(*PAIR_KEY, "'hits' AS kind", "seen_at").union(
            distinct_members.selectExpr(*PAIR_KEY, "kind", "NULL")
        )
        count_exprs = [
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("hits", "certificates", "logs")
        ]
        return events.groupBy(*PAIR_KEY).agg(
            *count_exprs,
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )


class AlertVerdicts(StreamingAggregation):
    """Each alerting domain with the first verdict issued within two days of its first alert.

    State holds the first alert time and all analyst verdicts per domain, so the result does not
    depend on arrival order across the two streams.
    """

    name = "alert_verdicts"
    keys = ("domain",)
    schema = """
        domain string, alerted_at timestamp_ntz, verdict_id bigint, verdict string,
        wait_seconds bigint
    """

    @staticmethod
    def events(messages: DataFrame, verdicts: DataFrame) -> DataFrame:
        """Union both streams into a single input for ``start``, so they share a checkpoint."""
        return messages.unionByName(
            filter_decisive_verdicts(verdicts), allowMissingColumns=True
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        decision = F.struct("decided_at", "verdict_id", "verdict").alias("decision")
        verdict_events = messages.filter("verdict IS NOT NULL").select(
            "domain", decision
        )
        alert_events = _get_alert_sightings(messages, self.watchlist).select(
            "domain", "received_at"
        )
        return (
            alert_events.unionByName(verdict_events, allowMissingColumns=True)
            .groupBy("domain")
            .agg(
                F.min("received_at").alias("alerted_at"),
                F.collect_set("decision").alias("decisions"),
            )
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        def seconds_since_alert(decision: Column) -> Column:
            return seconds_between(F.col("alerted_at"), decision["decided_at"])

        in_window = F.filter(
            "decisions",
            lambda decision: seconds_since_alert(decision).between(0, VERDICT_WINDOW),
        )
        with_verdict = updates.filter("alerted_at IS NOT NULL").withColumn(
            "answer", F.array_min(in_window)
        )
        wait_seconds = (
            F.floor(seconds_since_alert(F.col("answer")))
            .cast("long")
            .alias("wait_seconds")
        )
        self.table.upsert(
            with_verdict.select("domain", "alerted_at", "answer.*", wait_seconds)
        )


class NewIndicators:
    """Partner notifications, emitted once per serious domain-brand pair when it first alerts."""

    SCHEMA = """
        domain string, brand_name string, attack_type string, threat_score int, severity string,
        first_received_at timestamp_ntz
    """

    def __init__(self, warehouse: Warehouse, watchlist: Watchlist):
        self._watchlist = watchlist
        self.table = Table(
            warehouse.spark, warehouse.folder("notifications"), self.SCHEMA
        )

    def start(
        self, messages: DataFrame, every: str | None = UPDATE_INTERVAL
    ) -> StreamingQuery:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        # An updated pair is new if and only if all of its alerts come from the current batch.
        sightings = _get_alert_sightings(messages, self._watchlist).withColumn(
            "batch", F.current_timestamp()
        )
        pairs = (
            sightings.filter(is_serious())
            .groupBy(*PAIR_KEY, *_RATING_COLUMNS)
            .agg(
                F.min("received_at").alias("first_received_at"),
                (F.min("batch") == F.max("batch")).alias("is_new"),
            )
        )
        return for_each_batch(
            pairs, self._notify, self.table.checkpoint, every, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _notify(self, updates: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if it was already written; otherwise the state won't advance.
        with ScratchSpace(updates.sparkSession) as scratch:
            self.table.append_batch(scratch.keep(updates.filter("is_new")), batch_id)


def aggregate_alert_sightings(
    messages: DataFrame, watchlist: Watchlist, *group_cols
) -> DataFrame:
    """Return the alert count and first and last sighting per pair and ``group_cols``.

    Scoring runs after aggregation, so each group is scored once.
    """
    sightings = normalize_domains(typed_fields(messages))
    grouped = find_candidate_pairs(sightings, watchlist).groupBy(
        *PAIR_COLUMNS, *group_cols
    )
    aggregated = grouped.agg(
        F.count("*").alias("hits"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
    )
    return score(aggregated, watchlist.rules)


def _get_alert_sightings(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    return alerts(
        normalize_domains(typed_fields(messages), carry=["received_at"]), watchlist
    )
