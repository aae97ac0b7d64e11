"""Test batch replay, late data and crash recovery with synthetic domains and malformed lines."""

import gzip
import json
import random
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mimicwatch import Watchlist
from mimicwatch.jobs.export import MANIFEST_FILE_NAME
from mimicwatch.plans.registry import JOBS
from mimicwatch.sources import landing
from mimicwatch.sources.files import Location
from mimicwatch.sources.replay import LandingReplay, Replay, run_replays
from mimicwatch.streaming import indicators, monitors
from mimicwatch.streaming.warehouse import Service, start_raw_load
from tests.support.awkward import awkward_tables
from tests.support.failures import delete_last_commit, stop_at
from tests.support.tables import (
    START,
    START_SECOND,
    assert_same_rows,
    make_input_df,
    make_message,
    collect_rows,
    write_tables,
)

PHISHING_DOMAIN = "paypal-login.test"
# The last batch has late data: it moves certificate "b" before "a" and merges two alert waves.
DELIVERIES = [
    [
        make_message("a", PHISHING_DOMAIN, second=100),
        make_message("a", PHISHING_DOMAIN, second=100),
        make_message("c", "plain.test", second=200),
    ],
    [
        make_message(
            "b",
            PHISHING_DOMAIN,
            "paypall.test",
            second=3_700,
            issuer="Other CA",
            log_name=None,
        )
    ],
    [
        make_message("b", PHISHING_DOMAIN, second=9_000, seen=START_SECOND + 50.0),
        make_message(None, "paypall.test", second=9_001, seen=START_SECOND + 1_900.0),
        make_message("d", "paypal.test", second=9_002, seen=None),
    ],
]

SUMMARIES = {
    "stream_triage": indicators.TriageQueue,
    "stream_indicator_history": indicators.IndicatorHistory,
    "stream_new_indicators": indicators.NewIndicators,
    "stream_alert_rates": monitors.AlertRates,
    "stream_alert_waves": monitors.AlertWaves,
    "stream_log_heartbeat": monitors.LogHeartbeat,
}


def write_landing_file(warehouse, file_name, *domains):
    Path(warehouse.landing).mkdir(parents=True, exist_ok=True)
    lines = [
        json.dumps({"data": {"leaf_cert": {"all_domains": [domain]}}})
        for domain in domains
    ]
    Path(warehouse.landing, file_name).write_bytes(
        gzip.compress("\n{broken\n".join(lines).encode())
    )


def read_alerted_domains(warehouse):
    return sorted(row.domain for row in warehouse.alerts.read().collect())


def read_exported_domains(warehouse):
    return sorted(pq.read_table(warehouse.partner_export)["domain"].to_pylist())


@pytest.mark.parametrize("name", SUMMARIES)
def test_stream_matches_batch_result_after_late_data_and_replay(
    spark, warehouse, watchlist, tmp_path, name
):
    replay = Replay(
        [make_input_df(spark, "cert_messages", rows).coalesce(1) for rows in DELIVERIES]
    )

    def catch_up():
        job = SUMMARIES[name](warehouse, watchlist)
        job.start(replay.stream(), every=None).awaitTermination()
        return job

    for batch_index in range(len(DELIVERIES)):
        replay.deliver(batch_index)
        catch_up()
    delete_last_commit(next(Path(warehouse.root).rglob("_checkpoint")))
    reference_tables = write_tables(
        tmp_path,
        cert_messages=sum(DELIVERIES, []),
        brands=collect_rows(watchlist.brands),
    )
    assert_same_rows(catch_up().read(), reference_tables.rows(name))


@pytest.mark.parametrize("name", ["stream_triage", "stream_indicator_history"])
def test_result_is_independent_of_message_order(spark, warehouse, tmp_path, name):
    tables = awkward_tables()
    messages = random.Random(3).sample(
        tables["cert_messages"], len(tables["cert_messages"])
    )
    # Use few certificates so that each recurs across batches with earlier and later timestamps.
    messages = [
        {**row, "sha256": [None, "a", "b"][n % 3]} for n, row in enumerate(messages)
    ]
    job = SUMMARIES[name](
        warehouse, Watchlist(make_input_df(spark, "brands", tables["brands"]))
    )
    replay = Replay(
        [
            make_input_df(spark, "cert_messages", messages[n::5]).coalesce(1)
            for n in range(5)
        ]
    )
    run_replays(lambda: job.start(replay.stream(), every=None), replay)
    reference_tables = write_tables(
        tmp_path, cert_messages=messages, brands=tables["brands"]
    )
    assert_same_rows(job.read(), reference_tables.rows(name))


def test_verdicts_join_alerts_regardless_of_arrival_order(spark, warehouse, watchlist):
    message_replay = Replay(
        [
            make_input_df(spark, "cert_messages", [make_message("a", domain)])
            for domain in (PHISHING_DOMAIN, "paypall.test")
        ]
    )
    verdicts = [
        (1, "PAYPALL.test", "benign", START),
        (2, PHISHING_DOMAIN, "phishing", START),
    ]
    verdict_replay = Replay(
        [make_input_df(spark, "verdicts", [verdict]) for verdict in verdicts]
    )
    job = indicators.AlertVerdicts(warehouse, watchlist)
    run_replays(
        lambda: job.start(
            job.events(message_replay.stream(), verdict_replay.stream()), None
        ),
        message_replay,
        verdict_replay,
    )
    assert {row.domain: row.verdict_id for row in job.read().collect()} == {
        "paypall.test": 1,
        PHISHING_DOMAIN: 2,
    }


def test_service_recovers_between_stages_and_is_noop_without_new_files(
    spark, warehouse, watchlist
):
    def catch_up():
        Service(
            warehouse, landing.stream_lines(spark, warehouse.landing), lambda: watchlist
        ).catch_up()

    write_landing_file(warehouse, "one.jsonl.gz", PHISHING_DOMAIN, "plain.test")
    with stop_at(
        Location, "create_text", when=lambda file, text: "/domains/" in file.uri
    ):
        catch_up()
    catch_up()
    write_landing_file(warehouse, "two.jsonl.gz", "paypall.test")
    with stop_at(
        Location, "write_text", when=lambda file, text: "/partner_export/" in file.uri
    ):
        catch_up()
    catch_up()

    tables = (warehouse.raw, warehouse.domains, warehouse.alerts)
    head_commits = [table.head() for table in tables]
    export_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.partner_export).iterdir()
    }
    delete_last_commit(Path(warehouse.raw.checkpoint))
    catch_up()
    assert [table.head() for table in tables] == head_commits
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in export_mtimes.items()
    )
    assert read_exported_domains(warehouse) == [PHISHING_DOMAIN, "paypall.test"]
    assert [table.read().count() for table in tables] == [3, 3, 2]
    assert sorted(path.name for path in Path(warehouse.landing).iterdir()) == [
        "one.jsonl.gz",
        "two.jsonl.gz",
    ]


def test_running_service_applies_watchlist_changes_without_new_files(
    spark, warehouse, watchlist
):
    write_landing_file(warehouse, "one.jsonl.gz", PHISHING_DOMAIN, "zorvane-login.test")
    watchlists = [watchlist]
    manifest = Path(warehouse.partner_export, MANIFEST_FILE_NAME)
    lines_df = landing.stream_lines(spark, warehouse.landing)
    deadline = time.monotonic() + 180

    def wait_for_export(version):
        while not (
            manifest.exists() and f'"alerts_version": {version}' in manifest.read_text()
        ):
            assert not any(query.awaitTermination(1) for query in queries)
            assert time.monotonic() < deadline

    service = Service(warehouse, lines_df, lambda: watchlists[-1])
    service.catch_up()
    with service.running(load_every="1 second", refresh_every="1 second") as queries:
        write_landing_file(warehouse, ".two", "paypall.test")
        Path(warehouse.landing, ".two").rename(Path(warehouse.landing, "two.jsonl.gz"))
        wait_for_export(1)
        assert read_exported_domains(warehouse) == [PHISHING_DOMAIN, "paypall.test"]
        watchlists.append(
            Watchlist(
                make_input_df(spark, "brands", [("Zorvane", "zorvane", None, None)])
            )
        )
        wait_for_export(2)
    assert (
        read_alerted_domains(warehouse)
        == read_exported_domains(warehouse)
        == ["zorvane-login.test"]
    )
    assert not any(query.isActive for query in queries)


def test_deduplication_keeps_earliest_row_per_minute_across_triggers(
    spark, warehouse, watchlist
):
    def make_landing_df(file_number, landed_second, seen_second):
        leaf_cert = {"all_domains": [PHISHING_DOMAIN], "sha256": "a"}
        line = json.dumps(
            {"data": {"leaf_cert": leaf_cert, "seen": START_SECOND + seen_second}}
        )
        landed_at = START + timedelta(seconds=landed_second)
        return make_input_df(
            spark, "landing_lines", [(f"{file_number}.jsonl.gz", 1, line, landed_at)]
        )

    two_minutes_df = make_landing_df(1, 0, 5).union(make_landing_df(2, 60, 9))
    replay = LandingReplay(
        [two_minutes_df, make_landing_df(3, 59, -1), make_landing_df(4, 1, 0)]
    )
    run_replays(Service(warehouse, replay.stream(), lambda: watchlist).catch_up, replay)
    expected = [START - timedelta(seconds=1), START + timedelta(seconds=9)]
    assert sorted(row.seen_at for row in warehouse.domains.read().collect()) == expected
    assert (
        sorted(pq.read_table(warehouse.partner_export)["seen_at"].to_pylist())
        == expected
    )


@pytest.mark.parametrize("name", list(SUMMARIES)[:3])
def test_single_key_batch_reads_only_its_bucket(spark, warehouse, watchlist, name):
    large_message = make_message("a", *[f"paypal-login{i}.test" for i in range(200)])
    batches = [large_message], [make_message("b", "paypal-login0.test", second=60)]
    replay = Replay([make_input_df(spark, "cert_messages", rows) for rows in batches])
    job = SUMMARIES[name](warehouse, watchlist)
    replay.deliver(0)
    job.start(replay.stream(), every=None).awaitTermination()

    # Corrupt every file outside the key's bucket so that the next batch fails if it reads one.
    intact_row_count = 0
    for file in Path(warehouse.root).rglob("*.parquet"):
        domains = pq.ParquetFile(file).read()["domain"].to_pylist()
        if "bucket=" in str(file) and "paypal-login0.test" in domains:
            intact_row_count += len(domains)
        else:
            file.write_bytes(b"unreadable")
    replay.deliver(1)
    job.start(replay.stream(), every=None).awaitTermination()
    assert intact_row_count < 30 and job.table.head().version == 1


def test_loads_files_with_names_spark_treats_as_hidden(spark, watchlist, tmp_path):
    file_names = [".b.jsonl.gz", "_a.jsonl.gz", "c:1.jsonl.gz", "escaped~%41.jsonl.gz"]
    line_template = '{"x":1e999,"data":{"leaf_cert":{"sha256":"%s","all_domains":["paypall.test"]}}}'
    lines = [(name, 1, line_template % name, START) for name in file_names]
    input_dir = write_tables(
        tmp_path, landing_lines=lines, brands=collect_rows(watchlist.brands)
    ).path
    loaded = JOBS["load_raw"](spark, input_dir).collect()
    assert sorted((row.file_name, row.v) for row in loaded) == [
        (n, line_template % n) for n in file_names
    ]
    streamed = JOBS["stream_load_raw"](spark, input_dir).collect()
    assert sorted(row.file_name for row in streamed) == file_names
    assert JOBS["stream_landing_to_feed"](spark, input_dir).count() == len(file_names)


def test_skipped_file_is_logged_and_not_purged(spark, warehouse, caplog):
    replay = LandingReplay(
        [make_input_df(spark, "landing_lines", [("a.jsonl.gz", 1, "{}", START)])]
    )
    hidden_file = Location(spark, f"{replay.folder}/_b.jsonl.gz")
    hidden_file.create_text("")
    run_replays(lambda: start_raw_load(warehouse, replay.stream(), every=None), replay)
    assert hidden_file.exists() and "_b.jsonl.gz is not loaded" in caplog.text


def test_heartbeat_handles_thousands_of_keywords(spark, tmp_path):
    rng = random.Random(1)
    keywords = [
        "".join(rng.choices("abcdefgh", k=rng.randint(5, 9))) for _ in range(2_000)
    ]
    labels = ["".join(rng.choices("abcdefghijklm", k=8)) for _ in range(300)]
    data = write_tables(
        tmp_path,
        brands=[
            (f"Brand {n}", keywords[n], None, keywords[n::500]) for n in range(500)
        ],
        cert_messages=[
            make_message(label, f"{label}.test", log_name=label) for label in labels
        ],
    )
    expected = data.rows("stream_log_heartbeat")
    assert {row["kept"] for row in expected} == {0, 1}
    assert_same_rows(JOBS["stream_log_heartbeat"](spark, data.path), expected)


def test_replayed_files_are_purged_only_after_commit(spark, warehouse):
    replay = LandingReplay(
        [make_input_df(spark, "landing_lines", [("a.jsonl.gz", 1, "{}", START)])]
    )

    def run_raw_load():
        run_replays(
            lambda: start_raw_load(warehouse, replay.stream(), every=None), replay
        )

    with stop_at(Location, "create_text"):
        run_raw_load()
    assert Location(spark, f"{replay.folder}/a.jsonl.gz").exists()
    run_raw_load()
    assert not Location(spark, f"{replay.folder}/a.jsonl.gz").exists()
    assert warehouse.raw.read().filter("loaded_at IS NOT NULL").count() == 1
