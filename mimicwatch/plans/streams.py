"""Streaming jobs that run on a replay of the captured tables (see ``sources.replay``).

Each job is stopped midway and resumed from its checkpoint, then returns its final stored state.
A job treats every replay as new input, so use a separate ``output_dir`` for each run.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.functions.times import DAY
from mimicwatch.jobs import alerts
from mimicwatch.jobs.collector import Archiver, Collector, LogReader
from mimicwatch.jobs.export import read_feed
from mimicwatch.operators.domains import DOMAIN_COLUMNS
from mimicwatch.operators.governance import Reader, build_ioc_feed
from mimicwatch.operators.logs import plan_ranges
from mimicwatch.operators.messages import extract_fields, build_raw_rows, typed_fields
from mimicwatch.operators.scoring import ALERT_COLUMNS
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.landing import read_messages
from mimicwatch.sources.replay import (
    LandingReplay,
    Replay,
    run_replays,
    split_by_index,
    split_by_time,
)
from mimicwatch.sources.scratch import materialize, materialize_small
from mimicwatch.sources.warehouse import Warehouse
from mimicwatch.streaming import indicators, monitors
from mimicwatch.streaming.collector import start_entry_stream
from mimicwatch.streaming.warehouse import Service, start_domain_load, start_raw_load


def stream_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each log's entries starting at its cursor and return the volume ingested per log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    logs = materialize_small(inputs.log_sizes.filter("tree_size IS NOT NULL"))
    _replay_log_entries(Archiver(warehouse), logs, inputs)
    entry_stats = (
        warehouse.read_entries()
        .groupBy("log_url")
        .agg(
            F.count("*").alias("entries"),
            F.expr("sum(length(concat_ws('', leaf_input, extra_data))) AS text_length"),
        )
    )
    start_indexes = plan_ranges(logs, inputs.table("log_cursors")).select(
        "log_url", "start_index"
    )
    return (
        start_indexes.join(entry_stats, "log_url", "left")
        .fillna(0)
        .join(warehouse.cursors.read(), "log_url")
    )


def stream_collector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the largest logs, land suspicious certificates and return the landed messages."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    _replay_log_entries(
        Collector(warehouse, inputs.watchlist),
        materialize_small(inputs.followed_logs),
        inputs,
    )
    return read_messages(spark, warehouse.landing).drop("file_name")


def stream_load_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each arriving landing file exactly once, purge it and return a per-file summary."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = LandingReplay(split_by_time(inputs.table("landing_lines"), "landed_at"))
    run_replays(lambda: start_raw_load(warehouse, replay.stream(), every=None), replay)
    return (
        extract_fields(warehouse.raw.read())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("cert_sha256").alias("certificates"),
        )
    )


def stream_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append domains from new raw rows to the domain table, deduplicated within each minute."""
    warehouse = Warehouse(spark, output_dir)
    replay = Replay(split_by_time(Inputs(spark, data_dir).lines, "landed_at"))

    def parse_batch(batch: DataFrame) -> DataFrame:
        return extract_fields(build_raw_rows(batch))

    run_replays(
        lambda: start_domain_load(warehouse, replay.stream(), parse_batch, every=None),
        replay,
    )
    return warehouse.domains.read().selectExpr(
        "batch_start AS batch_minute", *DOMAIN_COLUMNS
    )


def refresh_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load messages into the domain table by day and refresh the alert table incrementally."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = Replay(split_by_time(inputs.messages, "received_at", DAY))

    def load_and_refresh() -> None:
        stream = replay.stream()
        query = start_domain_load(
            warehouse, stream, typed_fields, "received_at", DAY, every=None
        )
        query.awaitTermination()
        alerts.refresh_alerts(warehouse, inputs.watchlist)

    run_replays(load_and_refresh, replay)
    return warehouse.alerts.read().selectExpr(
        "date(batch_start) AS batch_date", *ALERT_COLUMNS
    )


def stream_landing_to_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all warehouse stages on incoming landing files and return the partner feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    replay = LandingReplay(split_by_time(inputs.table("landing_lines"), "landed_at"))
    run_replays(
        Service(
            warehouse, replay.stream(), lambda: inputs.watchlist, tlp=None
        ).catch_up,
        replay,
    )
    return build_ioc_feed(warehouse.alerts.read(), Reader("partner"))


def stream_partner_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revised_at: datetime = datetime(2025, 3, 24),
    purge: bool = False,
) -> DataFrame:
    """Run the service across a watchlist change and return a partner export snapshot per phase.

    Phase 1 loads the files landed before ``revised_at``, phase 2 only changes the watchlist, and
    phase 3 loads the remaining files. If ``purge`` is set, each file is deleted after loading.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = inputs.table("landing_lines")
    is_early = F.col("landed_at") < F.lit(revised_at.isoformat()).cast("timestamp_ntz")
    replay = LandingReplay(
        [lines.filter(is_early), lines.limit(0), lines.filter(~is_early)], purge
    )
    snapshots = []

    def get_watchlist() -> Watchlist:
        return inputs.revised_watchlist if snapshots else inputs.watchlist

    def run_phase() -> None:
        Service(warehouse, replay.stream(), get_watchlist).catch_up()
        feed = read_feed(spark, warehouse.partner_export)
        snapshots.append(
            materialize(feed.select(F.lit(len(snapshots) + 1).alias("phase"), "*"))
        )

    run_replays(run_phase, replay)
    return reduce(DataFrame.union, snapshots)


def stream_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored triage queue as messages arrive, including out-of-order messages."""
    return _replay_messages(indicators.TriageQueue, spark, data_dir, output_dir)


def stream_new_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Notify partners of each high-severity indicator exactly once and return all notifications."""
    return _replay_messages(indicators.NewIndicators, spark, data_dir, output_dir)


def stream_indicator_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track first-seen time, last-seen time and prevalence per alerting domain and brand."""
    return _replay_messages(indicators.IndicatorHistory, spark, data_dir, output_dir)


def stream_alert_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each brand's alerting sightings in sliding one-hour windows."""
    return _replay_messages(monitors.AlertRates, spark, data_dir, output_dir)


def stream_alert_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each brand's alerting sightings into session windows with a 30-minute gap."""
    return _replay_messages(monitors.AlertWaves, spark, data_dir, output_dir)


def stream_log_heartbeat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count received messages, prefilter matches and late arrivals per log and hour."""
    return _replay_messages(monitors.LogHeartbeat, spark, data_dir, output_dir)


def stream_alert_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match alerts to verdicts from the following two days to measure time to triage."""
    inputs = Inputs(spark, data_dir)
    job = indicators.AlertVerdicts(Warehouse(spark, output_dir), inputs.watchlist)
    message_replay = Replay(split_by_time(inputs.messages, "received_at"))
    verdict_replay = Replay(split_by_time(inputs.table("verdicts"), "decided_at"))
    events = job.events(message_replay.stream(), verdict_replay.stream())
    run_replays(lambda: job.start(events, every=None), message_replay, verdict_replay)
    return job.read()


def _replay_log_entries(reader: LogReader, logs: DataFrame, inputs: Inputs) -> None:
    reader.warehouse.cursors.initialise(inputs.table("log_cursors"))
    replay = Replay(split_by_index(inputs.entries.join(logs, "log_url", "left_semi")))
    run_replays(
        lambda: start_entry_stream(reader, logs, replay.stream(), every=None), replay
    )


def _replay_messages(
    job_type: type, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    job = job_type(Warehouse(spark, output_dir), inputs.watchlist)
    replay = Replay(split_by_time(inputs.messages, "received_at"))
    run_replays(lambda: job.start(replay.stream(), every=None), replay)
    return job.read()
