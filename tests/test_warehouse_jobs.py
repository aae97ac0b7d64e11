"""Tests for warehouse job write behavior and failure recovery, using synthetic domains."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mimicwatch import Watchlist
from mimicwatch.jobs import export
from mimicwatch.jobs.alerts import RefreshResult, refresh_alerts
from mimicwatch.jobs.backfill import rebuild_from_archive
from mimicwatch.jobs.domains import (
    write_domain_batches,
    build_batched_domain_rows,
    build_domain_rows,
    merge_domains,
)
from mimicwatch.jobs.quarantine import validate_messages
from mimicwatch.jobs.watchlist import store_watchlist
from mimicwatch.operators import governance, scoring
from mimicwatch.operators.domains import search_domains
from mimicwatch.operators.messages import typed_fields
from mimicwatch.plans import sharing
from mimicwatch.sources.files import Location
from tests.support import certificates as der
from tests.support.failures import stop_at
from tests.support.tables import (
    START,
    assert_same_rows,
    make_input_df,
    make_message,
    collect_rows,
    sightings,
)

DAY = 86_400


@pytest.fixture
def load(spark):
    return lambda *messages: build_domain_rows(
        typed_fields(make_input_df(spark, "cert_messages", messages))
    )


@pytest.fixture(scope="module")
def alerts(spark, watchlist):
    """Return two synthetic alerts: one CRITICAL with a null fingerprint and one MEDIUM."""
    return scoring.alerts(
        sightings(
            spark, make_message(None, "paypall.test"), make_message("b", "paypal.test")
        ),
        watchlist,
    )


def collect_domains(df):
    return sorted(row.domain for row in df.collect())


def test_merge_is_atomic_and_rewrites_only_partitions_with_replaced_rows(
    warehouse, load
):
    table = warehouse.domains
    table.append(
        load(
            make_message("a", "moved.test", second=DAY),
            make_message("b", "still.test", second=2 * DAY),
        )
    )
    table.append(
        load(
            make_message(None, "dated.test", seen=None),
            make_message("c", "undated.test", seen=None),
        )
    )
    updates_df = load(
        make_message("a", "moved.test", "new.test"),
        make_message(None, "dated.test"),
        make_message("b", "still.test", second=2 * DAY),
    )
    original_rows = collect_rows(table.read())
    with stop_at(Location, "create_text"):
        merge_domains(table, updates_df)
    assert_same_rows(table.read(), original_rows)

    outcomes = {
        row.domain: row.outcome for row in merge_domains(table, updates_df).collect()
    }
    assert outcomes == {
        "moved.test": "replaced",
        "dated.test": "replaced",
        "new.test": "inserted",
    }
    assert set(table.head().oldest_by_partition) == {"2025-03-04", "None"}
    assert sorted(
        (row.domain, row.seen_date and row.seen_date.day)
        for row in table.read().collect()
    ) == [
        ("dated.test", 3),
        ("moved.test", 3),
        ("new.test", 3),
        ("still.test", 5),
        ("undated.test", None),
    ]

    head_after_merge = table.head()
    assert (
        merge_domains(table, updates_df).isEmpty() and table.head() == head_after_merge
    )


def test_insert_only_merge_appends_new_rows(warehouse, watchlist, load):
    warehouse.domains.append(load(make_message("a", "paypall.test")))
    refresh_alerts(warehouse, watchlist)
    merge_domains(
        warehouse.domains, load(make_message("a", "paypall.test", "paypal-login.test"))
    )
    written_df = warehouse.domains.written_by(warehouse.domains.head())
    assert collect_domains(written_df) == ["paypal-login.test"]
    assert refresh_alerts(warehouse, watchlist) is RefreshResult.APPENDED


def test_updating_latest_batch_window_does_not_read_older_files(spark, warehouse):
    def write_messages(*messages):
        messages_df = typed_fields(make_input_df(spark, "cert_messages", messages))
        domains_df = build_batched_domain_rows(messages_df, "received_at", 60)
        write_domain_batches(
            warehouse.domains, domains_df, messages_df.select("received_at"), 60
        )

    write_messages(make_message("a", "old.test"))
    write_messages(make_message("b", "split.test", second=60))
    # Corrupt the first minute's files so that any attempt to read them fails.
    for file in Path(warehouse.domains.path).glob("version=0/*/*.parquet"):
        file.write_bytes(b"unreadable")
    for second in (61, 62):
        write_messages(make_message("b", "split.test", "new.test", second=second))
    assert collect_domains(warehouse.domains.read(after=0)) == [
        "new.test",
        "split.test",
    ]


def test_search_prunes_partitions_outside_date_range(spark, warehouse, load):
    warehouse.domains.append(
        load(
            make_message("a", "a%b.test", "axb.test"),
            make_message("b", "a%b.test", second=DAY),
        )
    )
    # Corrupt the out-of-range partition so that any attempt to read it fails.
    for file in Path(warehouse.domains.path).glob("*/seen_date=2025-03-04/*.parquet"):
        file.write_bytes(b"unreadable")
    search_terms_df = spark.createDataFrame([("a%b",), ("a%b",)], "needle string")
    day = date(2025, 3, 3)
    assert collect_domains(
        search_domains(warehouse.domains.read(), search_terms_df, day, day)
    ) == ["a%b.test"]


def test_alert_refresh_is_incremental_when_possible(spark, warehouse, watchlist, load):
    warehouse.domains.append(
        load(make_message("a", "paypall.test", "zorvane-login.test", second=9))
    )
    assert refresh_alerts(warehouse, watchlist) is RefreshResult.REBUILT
    (first_alert,) = collect_rows(warehouse.alerts.read())
    assert first_alert["scored_at"] is not None

    head_before_refresh = warehouse.alerts.head()
    assert (
        refresh_alerts(warehouse, Watchlist(watchlist.brands)) is RefreshResult.NOTHING
    )
    assert warehouse.alerts.head() == head_before_refresh

    warehouse.domains.append(load(make_message("b", "paypal-login.test", second=DAY)))
    assert refresh_alerts(warehouse, watchlist) is RefreshResult.APPENDED
    assert first_alert in collect_rows(warehouse.alerts.read())

    (next_day_alert,) = collect_rows(
        warehouse.alerts.read().filter("cert_sha256 = 'b'")
    )
    merge_domains(warehouse.domains, load(make_message("a", "paypall.test")))
    assert refresh_alerts(warehouse, watchlist) is RefreshResult.PATCHED
    updated_alert, unchanged_alert = collect_rows(
        warehouse.alerts.read().orderBy("cert_sha256")
    )
    assert (updated_alert["seen_at"], unchanged_alert) == (START, next_day_alert)

    revised_watchlist = Watchlist(
        make_input_df(spark, "brands", [("Zorvane", "zorvane", None, None)])
    )
    with stop_at(Location, "create_text"):
        refresh_alerts(warehouse, revised_watchlist)
    assert collect_domains(warehouse.alerts.read()) == [
        "paypal-login.test",
        "paypall.test",
    ]
    assert refresh_alerts(warehouse, revised_watchlist) is RefreshResult.REBUILT
    assert collect_domains(warehouse.alerts.read()) == ["zorvane-login.test"]


def test_rebuild_from_archive_is_idempotent_after_failure(spark, warehouse, watchlist):
    entries_df = make_input_df(
        spark,
        "log_entries",
        [
            der.make_log_entry(
                "a", 0, der.build_certificate("paypall.test", "plain.test")
            )
        ],
    )
    with stop_at(
        Location, "create_text", when=lambda file, text: "/alerts/" in file.uri
    ):
        rebuild_from_archive(warehouse, entries_df, watchlist)
    for _ in range(2):
        rebuild_from_archive(warehouse, entries_df, watchlist)
        assert [
            table.read().count()
            for table in (warehouse.raw, warehouse.domains, warehouse.alerts)
        ] == [1, 2, 1]
        assert collect_domains(spark.read.parquet(warehouse.partner_export)) == [
            "paypall.test"
        ]


def test_export_excludes_internal_data_and_overwrites_only_feed_files(
    spark, alerts, tmp_path
):
    with pytest.raises(ValueError, match="sharing label"):
        export.publish_feed(alerts, str(tmp_path), "BLUE")
    assert list(tmp_path.iterdir()) == []

    (tmp_path / "agreement.txt").touch()
    export.publish_feed(alerts.union(alerts).union(alerts), str(tmp_path), "CLEAR")
    assert len(list(tmp_path.glob("*.parquet"))) >= 3
    export.publish_feed(alerts, str(tmp_path), "RED")
    assert export.read_feed(spark, str(tmp_path)).select("domain", "tlp").collect() == [
        ("paypall.test", "RED")
    ]
    for file in tmp_path.rglob("*.parquet"):
        feed_table = pq.ParquetFile(file).read()
        assert feed_table.column_names == [*governance.FEED_COLUMNS, "tlp"]
        assert "MEDIUM" not in feed_table["severity"].to_pylist()
        assert "CLEAR" not in feed_table["tlp"].to_pylist()
    assert (tmp_path / "agreement.txt").exists()


def test_unknown_and_null_roles_are_treated_as_external(spark, alerts):
    role_edges_df = make_input_df(
        spark, "role_edges", [("desk", "analyst"), ("analyst", "partner")]
    )
    internal_reader, *external_readers = governance.resolve_readers(
        role_edges_df, ["desk", "partner", "Analyst", "nobody", None]
    )
    assert governance.apply_access_policies(alerts, internal_reader) is alerts
    assert not any(reader.internal for reader in external_readers)
    visible_df = governance.apply_access_policies(alerts, external_readers[-1]).select(
        "domain", "cert_sha256"
    )
    assert visible_df.collect() == [("paypall.test", governance.MASK)]


def test_store_watchlist_overwrites_existing_tables(spark, warehouse, watchlist):
    assert [df.count() for df in store_watchlist(warehouse, watchlist)] == [
        10,
        21,
        19,
        16,
    ]
    smaller_watchlist = Watchlist(
        make_input_df(spark, "brands", [("One", "one", None, ["o-ne", "on_e"])])
    )
    assert [df.count() for df in store_watchlist(warehouse, smaller_watchlist)] == [
        1,
        0,
        1,
        16,
    ]


def test_validation_splits_input_into_accepted_and_quarantined(spark, warehouse):
    valid = make_message("a" * 64, "a.test")
    invalid = make_message("A" * 64, "nodot", issuer="")
    tables = validate_messages(
        warehouse, make_input_df(spark, "cert_messages", [valid, invalid, valid])
    )
    assert_same_rows(tables.accepted, [valid, valid])
    assert_same_rows(
        tables.quarantine, [{**invalid, "reasons": ["fingerprint", "names", "issuer"]}]
    )


def test_revocation_requests_are_partitioned_by_issuer(spark, captured, tmp_path):
    requests_df = sharing.revocation_requests(spark, captured / "sf0.01", str(tmp_path))
    partitions = [
        pq.read_table(partition_dir) for partition_dir in tmp_path.rglob("recipient=*")
    ]
    assert sorted(
        sorted(set(partition["issuer"].to_pylist())) for partition in partitions
    ) == sorted(
        [row.issuer] for row in requests_df.select("issuer").distinct().collect()
    )
    assert len(partitions) > 1
