"""Streaming ingestion pipeline: landing files -> raw messages -> domains -> alerts -> export.

Each stage reads its upstream table and tracks its own offset, so it can be stopped, restarted
or fall behind without affecting the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mimicwatch.functions.times import MINUTE
from mimicwatch.jobs.alerts import refresh_alerts
from mimicwatch.jobs.domains import (
    write_domain_batches,
    build_batched_domain_rows,
    refresh_domains,
)
from mimicwatch.jobs.export import DEFAULT_TLP_LABEL, validate_tlp_label, refresh_feed
from mimicwatch.jobs.raw import parse_landing_lines
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.warehouse import Warehouse
from mimicwatch.streaming.triggers import for_each_batch, run_periodically

LOAD_INTERVAL = "1 minute"
REFRESH_INTERVAL = "5 minutes"


def start_raw_load(
    warehouse: Warehouse, lines: DataFrame, every: str | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Append valid messages from a stream of landing lines to the raw table, exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.raw.append_batch(parse_landing_lines(batch_df), batch_id)

    return for_each_batch(lines, process_batch, warehouse.raw.checkpoint, every)


def start_domain_load(
    warehouse: Warehouse,
    stream: DataFrame,
    to_certificates: Callable[[DataFrame], DataFrame],
    arrival_col: str = "landed_at",
    period_seconds: int = MINUTE,
    every: str | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Load the domain table directly from a stream, bypassing the raw table.

    ``to_certificates`` converts input rows to certificates with typed fields. Domain names are
    deduplicated within tumbling windows of ``period_seconds`` on the timestamp ``arrival_col``.
    """
    table = warehouse.domains

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.holds_batch(batch_id):
            rows = build_batched_domain_rows(
                to_certificates(batch_df), arrival_col, period_seconds
            )
            write_domain_batches(
                table,
                rows,
                batch_df.select(arrival_col),
                period_seconds,
                batch_id=batch_id,
            )

    return for_each_batch(stream, process_batch, table.checkpoint, every)


class Service:
    """Single entry point for all pipeline stages. ``lines`` is a stream of landing lines.

    ``get_watchlist`` is called on every refresh, so watchlist changes apply without new files.
    The partner export runs after the alerts in the same refresh, unless ``tlp`` is ``None``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        get_watchlist: Callable[[], Watchlist],
        tlp: str | None = DEFAULT_TLP_LABEL,
    ):
        if tlp is not None:
            validate_tlp_label(tlp)
        self._warehouse = warehouse
        self._lines = lines
        self._current_watchlist = get_watchlist
        self._tlp = tlp

    def catch_up(self) -> None:
        """Process each stage's backlog sequentially."""
        start_raw_load(self._warehouse, self._lines, every=None).awaitTermination()
        refresh_domains(self._warehouse)
        self._refresh_alerts()

    @contextmanager
    def running(
        self, load_every: str = LOAD_INTERVAL, refresh_every: str = REFRESH_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Run all stages concurrently and stop them when the context exits."""
        warehouse, queries = self._warehouse, []
        refresh_jobs = (
            (partial(refresh_domains, warehouse), warehouse.domains, load_every),
            (self._refresh_alerts, warehouse.alerts, refresh_every),
        )
        try:
            queries.append(start_raw_load(warehouse, self._lines, load_every))
            for refresh, table, every in refresh_jobs:
                queries.append(
                    run_periodically(warehouse.spark, refresh, table.checkpoint, every)
                )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def run(self) -> None:
        """Run all stages until one of them is stopped or fails."""
        with self.running() as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue

    def _refresh_alerts(self) -> None:
        refresh_alerts(self._warehouse, self._current_watchlist())
        if self._tlp is not None:
            refresh_feed(
                self._warehouse.alerts, self._warehouse.partner_export, self._tlp
            )
