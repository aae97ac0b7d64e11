"""Check jobs with no SQL equivalent using brute-force references, round trips or error bounds."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from mimicwatch.analytics.tree_hashes import log_tree_hashes
from mimicwatch.operators.decode import ENTRY_KEY
from mimicwatch.operators.messages import MESSAGE_COLUMNS
from mimicwatch.plans.registry import JOBS
from mimicwatch.sources.inputs import Inputs
from tests.support import brute_force
from tests.support.tables import (
    EPOCH,
    START,
    assert_same_rows,
    select_columns,
    collect_rows,
    write_tables,
)


@pytest.fixture
def run(spark, data):
    return lambda name, *options: collect_rows(JOBS[name](spark, data.path, *options))


@pytest.fixture(scope="session")
def entries(data, tmp_path_factory):
    """Decode distinct log entries by brute force; ``stages`` is 5 if they pass the prefilter."""
    distinct_entries = data.query("SELECT DISTINCT * FROM log_entries").to_pylist()
    rows = [
        {**brute_force.read_entry(row), "received_at": START}
        for row in distinct_entries
    ]
    rows_with_domains = [row for row in rows if row["stages"] == 4]
    decoded_tables = write_tables(
        tmp_path_factory.mktemp("decoded"),
        cert_messages=rows_with_domains,
        brands=data.rows("brands"),
    )
    candidate_names = {row["name"] for row in decoded_tables.rows("candidate_names")}
    for row in rows_with_domains:
        row["stages"] += not candidate_names.isdisjoint(row["all_domains"])
    return rows


def filter_by_stages_passed(entries, min_stages):
    return [row for row in entries if row["stages"] >= min_stages]


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def filter_collected_entries(entries, data, table_name):
    monitored_urls = {row["log_url"] for row in data.rows("discover_logs")}
    keys = group_by_key(data.rows(table_name), *ENTRY_KEY)
    return [
        e
        for e in entries
        if e["log_url"] in monitored_urls and (e["log_url"], e["entry_index"]) in keys
    ]


def test_extract_certificates(run, entries):
    fields = ("sha256", "san_dns", "subject_cn", "issuer", "not_before", "not_after")
    assert_same_rows(
        run("extract_certificates"),
        select_columns(filter_by_stages_passed(entries, 3), *ENTRY_KEY, *fields),
    )


def test_build_messages(run, entries):
    expected = select_columns(
        filter_by_stages_passed(entries, 4), *ENTRY_KEY, *MESSAGE_COLUMNS
    )
    assert_same_rows(
        run("build_messages"),
        [{**m, "message_type": "certificate_update"} for m in expected],
    )


def test_backfill_landing(run, entries):
    assert_same_rows(
        run("backfill_landing"),
        select_columns(filter_by_stages_passed(entries, 5), *MESSAGE_COLUMNS),
    )


def test_stream_collector(run, data, entries):
    prefiltered = filter_by_stages_passed(
        filter_collected_entries(entries, data, "consecutive_entries"), 5
    )
    assert_same_rows(
        run("stream_collector"), select_columns(prefiltered, *MESSAGE_COLUMNS)
    )


def test_collect_cycle(run, data, entries):
    entries_by_log = group_by_key(
        filter_collected_entries(entries, data, "entry_scan"), "log_url"
    )
    cursors = {
        row["log_url"]: row["next_index"] for row in data.rows("advance_cursors")
    }
    expected = [
        {
            "log_url": url,
            "start_index": (
                cursors[url] - len(entries_by_log[url,]) if url in cursors else None
            ),
            "seen": len(entries_by_log[url,]),
            "kept": len(filter_by_stages_passed(entries_by_log[url,], 5)),
            "next_index": cursors.get(url),
        }
        for (url,) in group_by_key(data.rows("discover_logs"), "log_url")
    ]
    assert_same_rows(run("collect_cycle"), expected)


def test_entries_to_triage(run, data, entries, tmp_path):
    landed_tables = write_tables(
        tmp_path,
        cert_messages=filter_by_stages_passed(entries, 5),
        brands=data.rows("brands"),
    )
    queue = run("entries_to_triage")
    expected = landed_tables.rows("triage_queue")
    assert_same_rows(queue, expected)
    assert select_columns(queue, "threat_score", "seen_at") == select_columns(
        expected, "threat_score", "seen_at"
    )


def test_ingest_stats(run, entries):
    expected = []
    for (url,), rows in {**group_by_key(entries, "log_url"), (None,): entries}.items():
        stages = enumerate(["seen", "decoded", "parsed", "named", "kept"], start=1)
        counts = {
            name: len(filter_by_stages_passed(rows, stage)) for stage, name in stages
        }
        expected.append(
            {
                "log_url": url,
                **counts,
                "kept_share": counts["kept"] / len(rows) if rows else None,
            }
        )
    assert_same_rows(run("ingest_stats"), expected)


def test_precertificate_pairs(run, entries):
    expected = []
    for (issuer, serial), rows in group_by_key(
        filter_by_stages_passed(entries, 3), "issuer", "serial"
    ).items():
        pair = {
            "issuer": issuer,
            "serial": serial,
            "sightings": len(rows),
            "delay_ms": None,
        }
        for kind in ("precert", "final"):
            matches = [
                (r["ts_ms"], r["sha256"])
                for r in rows
                if (r["entry_type"] == 0) == (kind == "final")
            ]
            pair[f"{kind}_ms"], pair[f"{kind}_sha256"] = min(
                matches, default=(None, None)
            )
        if pair["precert_sha256"] and pair["final_sha256"]:
            pair["delay_ms"] = pair["final_ms"] - pair["precert_ms"]
        expected.append(pair)
    assert_same_rows(run("precertificate_pairs"), expected)


def test_revocation_requests(run, data, entries, tmp_path):
    rows_with_domains = filter_by_stages_passed(entries, 4)
    expiries = sorted(row["not_after"] for row in rows_with_domains) or [0]
    cutoff = expiries[len(expiries) // 4]
    unexpired = [row for row in rows_with_domains if row["not_after"] >= cutoff]
    decoded_tables = write_tables(
        tmp_path, cert_messages=unexpired, brands=data.rows("brands")
    )
    high_score_pairs = group_by_key(
        [r for r in decoded_tables.rows("score_pairs") if r["threat_score"] >= 70],
        "domain",
    )
    expected = []
    for (issuer, serial), rows in group_by_key(unexpired, "issuer", "serial").items():
        domains = {
            name.lower().lstrip("*.") for row in rows for name in row["all_domains"]
        }
        if pairs := [pair for domain in domains for pair in high_score_pairs[domain,]]:
            high_score_domains = sorted({pair["domain"] for pair in pairs})
            earliest_entry = min(
                (row["seen"], row["log_url"], row["entry_index"]) for row in rows
            )
            request = {
                "issuer": issuer,
                "serial": serial,
                "serious_domains": high_score_domains,
                "fingerprints": sorted({row["sha256"] for row in rows}),
                "max_score": max(pair["threat_score"] for pair in pairs),
                "other_domains": len(domains) - len(high_score_domains),
            }
            expected.append({**request, **dict(zip(ENTRY_KEY, earliest_entry[1:]))})
    assert expected or not entries
    assert_same_rows(
        run("revocation_requests", None, EPOCH + timedelta(seconds=cutoff)), expected
    )


def test_log_tree_hashes(spark, run, data):
    expected = brute_force.subtrees(data.rows("log_entries"))
    assert_same_rows(run("log_tree_hashes"), expected)
    archive_df = Inputs(spark, data.path).table("log_entries")
    assert_same_rows(log_tree_hashes(archive_df, levels_per_pass=3), expected)


def test_write_message_batches_round_trip(run, data):
    written = run("write_message_batches")
    expected = [
        {**row, "seen": row["seen"] if math.isfinite(row["seen"] or 0) else None}
        for row in select_columns(data.rows("cert_messages"), *MESSAGE_COLUMNS)
    ]
    assert_same_rows(select_columns(written, *MESSAGE_COLUMNS), expected)
    assert all(len(rows) <= 200 for rows in group_by_key(written, "file_name").values())


def test_load_raw_round_trip(run, data):
    def canonicalize_json(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    lines = group_by_key(data.rows("landing_lines"), "file_name", "line_no")
    expected = []
    for row in data.rows("landed_messages"):
        text = lines[row["file_name"], row["line_no"]][0]["line"]
        message_type = (
            json.loads(text).get("message_type")
            if text.strip().startswith("{")
            else None
        )
        message_type = message_type if isinstance(message_type, str) else None
        expected.append(
            {**row, "message_type": message_type, "v": canonicalize_json(text)}
        )
    loaded = [{**row, "v": canonicalize_json(row["v"])} for row in run("load_raw")]
    assert_same_rows(
        loaded, select_columns(expected, "file_name", "message_type", "sha256", "v")
    )


def test_choose_covering_logs(run, data):
    certs_by_log = {
        log: {row["sha256"] for row in rows} - {None}
        for (log,), rows in group_by_key(
            data.rows("prefilter_certificates"), "log_name"
        ).items()
        if log is not None
    }
    all_certs, covered, expected = set().union(*certs_by_log.values()), set(), []
    while covered != all_certs:
        log = max(
            sorted(certs_by_log), key=lambda name: len(certs_by_log[name] - covered)
        )
        step = {
            "step": len(expected) + 1,
            "log_name": log,
            "added": len(certs_by_log[log] - covered),
        }
        covered |= certs_by_log[log]
        expected.append(
            {
                **step,
                "covered": len(covered),
                "covered_share": len(covered) / len(all_certs),
            }
        )
    assert_same_rows(run("choose_covering_logs"), expected)


def test_lookalike_families(run, data):
    alerted_domains = {row["domain"] for row in data.rows("alerting_pairs")}
    label_by_domain = {
        r["domain"]: r["sld_norm"]
        for r in data.rows("sightings")
        if r["domain"] in alerted_domains
    }
    labels = set(label_by_domain.values()) - {""}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(labels, 2)
        if abs(len(a) - len(b)) < 2 and len({*a} ^ {*b}) < 3
    )
    family_by_label = brute_force.components(
        labels,
        [pair for pair in candidate_pairs if brute_force.levenshtein(*pair) == 1],
    )
    label_counts = Counter(family_by_label.values())
    domain_counts = Counter(map(family_by_label.get, label_by_domain.values()))
    expected = [
        {
            "sld_norm": label,
            "family": root,
            "family_labels": label_counts[root],
            "family_domains": domain_counts[root],
        }
        for label, root in family_by_label.items()
    ]
    assert_same_rows(run("lookalike_families"), expected)


def test_pivot_from_confirmed(run, data):
    rows_with_cert = [
        row for row in data.rows("remove_allowlisted") if row["cert_sha256"] is not None
    ]
    eligible = [
        row
        for rows in group_by_key(rows_with_cert, "domain").values()
        if len(rows) <= 20
        for row in rows
    ]
    cert_groups = group_by_key(eligible, "cert_sha256").values()
    edges = {
        (a["domain"], b["domain"]) for rows in cert_groups for a in rows for b in rows
    }
    confirmed = {
        row["domain"]
        for row in data.rows("domain_labels")
        if row["label"] == "phishing"
    }
    reachable = brute_force.nearest_seeds(
        edges, confirmed & {row["domain"] for row in eligible}
    )
    alerted_domains = {row["domain"] for row in data.rows("alerting_pairs")}
    expected = [
        {
            "domain": domain,
            "hops": hops,
            "seed_domain": seed,
            "alerted": domain in alerted_domains,
        }
        for domain, (hops, seed) in reachable.items()
    ]
    assert_same_rows(run("pivot_from_confirmed"), expected)


def test_approx_distinct_domains_within_five_percent(run, data):
    dated_rows = [
        {**row, "day": row["seen_at"].date()}
        for row in data.rows("sightings")
        if row["seen_at"]
    ]
    rows_by_log_day = dict(group_by_key(dated_rows, "ct_log", "day"))
    estimates = run("approx_distinct_domains")
    assert {(e["ct_log"], e["seen_date"]): e["name_rows"] for e in estimates} == {
        key: len(rows) for key, rows in rows_by_log_day.items()
    }
    for estimate in estimates:
        for column, window_days in (("day_domains", 1), ("week_domains", 7)):
            keys = [
                (estimate["ct_log"], estimate["seen_date"] - timedelta(days_ago))
                for days_ago in range(window_days)
            ]
            exact = len(
                {row["domain"] for key in keys for row in rows_by_log_day.get(key, [])}
            )
            assert estimate[column] == pytest.approx(exact, rel=0.05)


def test_approx_landing_delay_rank_error_within_half_a_percent(run, data):
    landed_at_by_file = {
        row["file_name"]: row["landed_at"] for row in data.rows("landing_lines")
    }
    rows_by_log = group_by_key(
        [row for row in data.rows("extract_fields") if row["seen_at"]], "ct_log"
    )
    estimates = run("approx_landing_delay")
    assert len(estimates) == len(rows_by_log)
    for estimate in estimates:
        rows = rows_by_log[estimate["ct_log"],]
        delays = sorted(
            (landed_at_by_file[row["file_name"]] - row["seen_at"]).total_seconds()
            for row in rows
        )
        assert (estimate["messages"], estimate["max_delay"]) == (len(rows), delays[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(rows)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(rows)), len(rows))
            assert delays[min_rank - 1] <= estimate[column] <= delays[max_rank - 1]


def test_approx_heavy_parents_within_error_bounds(run, data):
    exact = Counter(
        ".".join(row["domain"].split(".")[-2:]) for row in data.rows("sightings")
    )
    reported = {row["parent"]: row["name_rows"] for row in run("approx_heavy_parents")}
    tolerance = 0.0005 * exact.total()
    assert {
        parent for parent, count in exact.items() if count >= 2 * tolerance
    } <= reported.keys()
    assert all(
        exact[parent] >= tolerance >= abs(count - exact[parent])
        for parent, count in reported.items()
    )


def test_fit_score_weights_converges(run, data):
    labels = {row["domain"]: row["label"] for row in data.rows("domain_labels")}
    scored_pairs = group_by_key(
        [row for row in data.rows("score_pairs") if row["domain"] in labels],
        "domain",
        "brand_name",
    )
    examples = [
        row
        for row in data.rows("resemblances")
        if (row["domain"], row["brand_name"]) in scored_pairs
    ]
    feature_values = {
        "brand": [e["contains_brand"] for e in examples],
        "lure": [e["has_combo_term"] for e in examples],
        "distance_1": [e["edit_dist"] == 1 for e in examples],
        "distance_2": [e["edit_dist"] == 2 for e in examples],
        "folded": [e["folded"] and e["edit_dist"] <= 1 for e in examples],
        "similar": [e["jw_sim"] >= 90 for e in examples],
        "intercept": [True for e in examples],
    }
    fitted = {row["feature"]: row for row in run("fit_score_weights")}
    assert {name: row["examples"] for name, row in fitted.items()} == {
        n: sum(v) for n, v in feature_values.items()
    }

    weights = [fitted[name]["weight"] for name in feature_values]
    targets = np.array([labels[e["domain"]] == "phishing" for e in examples])
    if len(set(targets)) < 2:
        assert weights == [None] * 7
        return
    features = np.array(list(feature_values.values()), dtype=float)
    residuals = 1 / (1 + np.exp(-np.dot(weights, features))) - targets
    gradient = features @ residuals / len(examples) + 0.01 * np.array(
        [*weights[:-1], 0]
    )
    assert np.abs(gradient).max() < 1e-9


def test_phishing_classifier_outperforms_rules_on_temporal_holdout(run, data, tmp_path):
    predictions = run("phishing_classifier", str(tmp_path))
    expected = {row["domain"]: ("unlabelled", None) for row in data.rows("sightings")}
    for row in data.rows("domain_labels"):
        if row["domain"] in expected:
            subset = "train" if row["decided_at"] < datetime(2025, 3, 24) else "test"
            expected[row["domain"]] = (subset, row["label"])
    assert sorted(
        (r["domain"], (r["subset"], r["label"])) for r in predictions
    ) == sorted(expected.items())
    assert all(0 <= row["probability"] <= 1 for row in predictions)

    held_out = group_by_key(
        [row for row in predictions if row["subset"] == "test"], "label"
    )
    if min(len(held_out["phishing",]), len(held_out["benign",])) < 30:
        return
    alerts = group_by_key(data.rows("alerting_pairs"), "domain")

    def compute_auc(score_fn):
        phishing_scores, benign_scores = (
            [score_fn(row) for row in held_out[label,]]
            for label in ("phishing", "benign")
        )
        return (
            np.sign(np.subtract.outer(phishing_scores, benign_scores)).mean() + 1
        ) / 2

    model_auc = compute_auc(lambda row: row["probability"])
    rules_auc = compute_auc(
        lambda row: max(
            [pair["threat_score"] for pair in alerts[row["domain"],]], default=0
        )
    )
    assert model_auc > rules_auc + 0.05
    reported = json.loads(next(tmp_path.rglob("evaluation.json")).read_text())
    assert reported == pytest.approx(
        {"model_auc": model_auc, "rules_auc": rules_auc}, abs=1e-9
    )


def test_naming_kit_clusters(run, data):
    clustered = run("naming_kit_clusters")
    alerts = group_by_key(data.rows("build_alerts"), "domain")
    assert sorted((row["domain"],) for row in clustered) == sorted(alerts)
    for row in clustered:
        timestamps = [
            alert["seen_at"] for alert in alerts[row["domain"],] if alert["seen_at"]
        ]
        assert row["first_seen_at"] == min(timestamps, default=None)
        row["day"] = min(timestamps).toordinal() if timestamps else -99

    edges = [
        (a["domain"], b["domain"])
        for group in group_by_key(clustered, "pattern", "issuer").values()
        for a, b in combinations(group, 2)
        if abs(a["day"] - b["day"]) <= 3
    ]
    kit_by_domain = brute_force.components([row["domain"] for row in clustered], edges)
    assert {row["domain"]: row["kit"] for row in clustered} == kit_by_domain
    for members in group_by_key(clustered, "kit").values():
        brands = sorted(
            {alert["brand_name"] for row in members for alert in alerts[row["domain"],]}
        )
        assert all(
            (row["kit_domains"], row["kit_brands"]) == (len(members), brands)
            for row in members
        )
