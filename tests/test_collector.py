"""Offline collector tests using fake CT logs with partial responses, errors and outages."""

import json
import logging
import time
from dataclasses import dataclass, field
from http.client import HTTPException
from pathlib import Path
from unittest.mock import patch
from urllib.parse import parse_qs, urlsplit

import pytest

from mimicwatch import Polling
from mimicwatch.jobs.collector import Archiver, Collector
from mimicwatch.sources.archive import read_archive
from mimicwatch.sources.files import Location
from mimicwatch.sources.inputs import SCHEMAS
from mimicwatch.sources.landing import read_messages
from mimicwatch.sources.live import LOG_LIST_URL, ConnectionPool, LiveLogClient
from mimicwatch.sources.replay import Replay, run_replays
from mimicwatch.sources.store import Table
from mimicwatch.streaming import collector as following
from tests.support import certificates as der
from tests.support.failures import stop_at
from tests.support.tables import make_input_df

SUSPECT = der.build_certificate("paypal-login.test")
INNOCENT = der.build_certificate("plain.test")


def make_log_entries(url, size):
    """Build entries whose timestamp in seconds equals their index. Even indexes are suspicious."""
    return [
        der.make_log_entry(url, i, INNOCENT if i % 2 else SUSPECT, ts_ms=1000 * i)
        for i in range(size)
    ]


def make_fake_log_client(tree_sizes, breaks_at=None):
    """Build a client for fake logs. Each URL times out once, and pages hold up to three entries."""
    entries_by_host = {
        host: make_log_entries(f"https://{host}/", size or 0)
        for host, size in tree_sizes.items()
    }

    @dataclass
    class FakeLogServer:
        asked: set = field(default_factory=set)

        def __call__(self, url, timeout):
            if url not in self.asked:
                self.asked.add(url)
                raise TimeoutError(url)
            if url == LOG_LIST_URL:
                log_list = [
                    {
                        "description": f"Argon {h}",
                        "url": f"https://{h}",
                        "state": {"usable": {}},
                    }
                    for h in entries_by_host
                ]
                return json.dumps({"operators": [{"logs": log_list}]})
            _, host, path, query, _ = urlsplit(url)
            if tree_sizes[host] is None:
                raise ConnectionRefusedError(url)
            if path == "/ct/v1/get-sth":
                return json.dumps({"tree_size": tree_sizes[host]})
            start, end = (int(parse_qs(query)[name][0]) for name in ("start", "end"))
            if (host, start) == breaks_at:
                return "<html>bad gateway</html>"
            return json.dumps({"entries": entries_by_host[host][start : end + 1][:3]})

    return LiveLogClient(
        get=FakeLogServer(), first_pause_seconds=0, entries_per_slice=5
    )


def read_landed_messages(warehouse):
    return sorted(
        (row.log_name, row.seen)
        for row in read_messages(warehouse.spark, warehouse.landing).collect()
    )


def cursors(warehouse):
    return dict(warehouse.cursors.read().collect())


def make_log_sizes_df(spark, **tree_sizes):
    return spark.createDataFrame(
        list(tree_sizes.items()), "log_url string, tree_size bigint"
    )


def test_failing_log_does_not_block_other_cursors(warehouse, watchlist):
    collector = Collector(warehouse, watchlist, Polling(max_logs=2, backfill=12))
    tree_sizes = {"tiny.test": 1, "big.test": 20, "flaky.test": 12, "down.test": None}
    logs = following.discover_live_logs(collector, make_fake_log_client(tree_sizes))

    following.poll_live_logs(
        collector, make_fake_log_client(tree_sizes, breaks_at=("flaky.test", 3)), logs
    )
    assert cursors(warehouse) == {"https://big.test/": 20, "https://flaky.test/": 3}

    following.poll_live_logs(
        collector, make_fake_log_client({**tree_sizes, "big.test": None}), logs
    )
    assert cursors(warehouse) == {"https://big.test/": 20, "https://flaky.test/": 12}
    assert read_landed_messages(warehouse) == [
        *[("Argon big.test", index) for index in range(8, 20, 2)],
        *[("Argon flaky.test", index) for index in range(0, 12, 2)],
    ]


def test_live_polling_runs_multiple_cycles(warehouse, watchlist):
    collector = Collector(warehouse, watchlist, Polling(entries_per_cycle=4))
    query = following.start_live_polling(
        collector, make_fake_log_client({"a.test": 7}), every="1 second"
    )
    deadline = time.monotonic() + 180
    try:
        while len(list(Path(warehouse.landing).glob("batch=*"))) < 2:
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert read_landed_messages(warehouse) == [
        ("Argon a.test", index) for index in (0, 2, 4, 6)
    ]


def test_connection_pool_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        ConnectionPool()("file:///etc/hostname", 1)


def test_connection_pool_reuses_host_connection_and_resets_it_on_failure():
    pool = ConnectionPool()
    with patch("mimicwatch.sources.live.HTTPSConnection") as mock_https:
        connection = mock_https.return_value
        response = connection.getresponse.return_value
        response.status, response.read.side_effect = 200, [
            b"1",
            b"2",
            TimeoutError,
            b"",
        ]
        assert [pool(f"https://log.test/entries?start={n}", 1) for n in (1, 2)] == [
            b"1",
            b"2",
        ]
        assert connection.request.call_args.args == ("GET", "/entries?start=2")
        with pytest.raises(TimeoutError):
            pool("https://log.test/", 1)
        response.status = 503
        with pytest.raises(HTTPException, match="503"):
            pool("https://log.test/", 1)
    assert (mock_https.call_count, connection.close.call_count) == (1, 1)


def test_lands_exactly_once_after_crashes_before_and_after_cursor_commit(
    spark, warehouse, watchlist
):
    archive_df = make_input_df(spark, "log_entries", make_log_entries("a", 4))

    def run_collector():
        return Collector(warehouse, watchlist).run(
            make_log_sizes_df(spark, a=4),
            lambda ranges: read_archive(ranges, archive_df),
        )

    with stop_at(Table, "replace"):
        run_collector()
    assert (cursors(warehouse), read_landed_messages(warehouse)) == ({}, [])

    with stop_at(Location, "rename", when=lambda source, target: "landing" in target):
        run_collector()
    assert (cursors(warehouse), read_landed_messages(warehouse)) == ({"a": 4}, [])

    staged_files = {file.name for file in Path(warehouse.landing).rglob("*.gz")}
    assert run_collector().report.first().seen == 0
    assert read_landed_messages(warehouse) == [("name of a", 0), ("name of a", 2)]
    assert {file.name for file in Path(warehouse.landing).rglob("*.gz")} == staged_files


def test_buffers_out_of_order_entries_and_respects_cycle_limit(
    spark, warehouse, caplog
):
    rows = make_log_entries("a", 9)
    replay = Replay(
        [
            make_input_df(spark, "log_entries", batch)
            for batch in (rows[:1] + rows[2:], rows[:3])
        ]
    )
    archiver = Archiver(warehouse, Polling(entries_per_cycle=2))
    logs_df = make_log_sizes_df(spark, a=8)
    with caplog.at_level(logging.INFO, "mimicwatch"):
        run_replays(
            lambda: following.start_entry_stream(
                archiver, logs_df, replay.stream(), None, 2
            ),
            replay,
        )
    assert sorted(
        row.entry_index for row in warehouse.read_entries().collect()
    ) == list(range(8))
    assert [record.args[2] for record in caplog.records if "cycle" in record.msg] == [
        1,
        2,
        2,
        2,
        1,
    ]
    buffered_df = Table(
        spark, warehouse.folder("held_entries"), SCHEMAS["log_entries"]
    ).read()
    assert [row.entry_index for row in buffered_df.collect()] == [8]
