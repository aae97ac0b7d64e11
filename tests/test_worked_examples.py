"""Tests for report and tuning jobs on small synthetic inputs with hand-computed results."""

from datetime import date, timedelta
from hashlib import sha256
from math import log2

import pytest

from mimicwatch.plans.registry import JOBS
from tests.support.tables import (
    START,
    START_SECOND,
    assert_same_rows,
    make_message,
    write_tables,
)

DAY = 86_400
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
BRANDS = [
    ("Pay", "paypal", ["paypal.com", "eu.paypal.com"], ["paypal"]),
    ("Zor", "zorvane", ["zorvane.com"], ["zorv-bank"]),
]
# Scores against "paypal": brand match 50, lure word 25, one edit 45, homoglyph 30, similarity 15.
DOUBLED_LETTER_DOMAIN = (
    "paypall.test"  # 50 + 45 + 15, capped at 100: CRITICAL, BRAND_ABUSE
)
LURE_DOMAIN = "paypal-login.test"  # 50 + 25 + 15 = 90: CRITICAL, COMBOSQUATTING
EXACT_BRAND_DOMAIN = "paypal.test"  # 50 + 15 = 65: MEDIUM, BRAND_ABUSE
TYPO_DOMAIN = "paypol.test"  # 45 + 15 = 60: MEDIUM, TYPOSQUATTING
HOMOGLYPH_DOMAIN = "paypa1.test"  # 30 + 15 = 45: no alert, HOMOGLYPH


def make_subdomains(*labels):
    """Return one subdomain of host.test per label, each scoring 50 + 25 = 75: HIGH, COMBOSQUATTING."""
    return [f"{label}.paypal.login.host.test" for label in labels]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **tables):
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, **{"brands": BRANDS, **tables}).path
        )
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_job_output


def test_build_alert_rollup(check):
    messages = [
        make_message("a", DOUBLED_LETTER_DOMAIN, EXACT_BRAND_DOMAIN),
        make_message("b", DOUBLED_LETTER_DOMAIN),
        make_message(None, TYPO_DOMAIN, seen=None),
    ]
    dated_metrics = (3, 2, 2, 2, 265 / 3)
    undated_metrics = (1, 1, 0, 0, 60.0)
    total_metrics = (4, 3, 2, 2, 81.25)
    expected = [
        (3, "Pay", MONDAY, "BRAND_ABUSE", *dated_metrics),
        (3, "Pay", None, "TYPOSQUATTING", *undated_metrics),
        (2, "Pay", MONDAY, None, *dated_metrics),
        (2, "Pay", None, None, *undated_metrics),
        (1, "Pay", None, None, *total_metrics),
        (0, None, None, None, *total_metrics),
    ]
    check("alert_rollup", expected, cert_messages=messages * 2)


def test_compute_abuse_rates(check):
    messages = [
        make_message("a", LURE_DOMAIN, "plain.test", "paypal.com"),
        make_message("b", LURE_DOMAIN, issuer=None),
        make_message("c", "other.com", issuer=""),
    ]
    expected = [
        ("issuer", "Test CA", 3, 1, 1 / 3, 4 / 3),
        ("issuer", None, 1, 1, 1.0, 4.0),
        ("issuer", "", 1, 0, 0.0, 0.0),
        ("tld", "test", 2, 1, 0.5, 2.0),
        ("tld", "com", 2, 0, 0.0, 0.0),
    ]
    check("abuse_rates", expected, cert_messages=messages)


def test_get_top_alerts_per_brand(check):
    domains = make_subdomains(*"abcdefghijk")
    messages = [
        make_message("a", DOUBLED_LETTER_DOMAIN, LURE_DOMAIN, *domains),
        make_message("b", domains[-1]),
        make_message(None, domains[1]),
        make_message("c", EXACT_BRAND_DOMAIN, seen=None),
    ]
    verdicts = [
        (1, DOUBLED_LETTER_DOMAIN, "benign", START),
        (2, LURE_DOMAIN, "phishing", START),
    ]
    ranked = [(LURE_DOMAIN, 90, 1, True), (domains[-1], 75, 2, False)]
    ranked += [(domain, 75, 1, False) for domain in domains[:8]]
    expected = [("Pay", MONDAY, rank, *row) for rank, row in enumerate(ranked, 1)]
    check("top_alerts_per_brand", expected, cert_messages=messages, verdicts=verdicts)


def test_detect_brand_alert_spikes(check):
    # Day 7 is exactly 2x its trailing mean. Day 8 has too few alerts; day 21 is under the 2x ratio.
    alerts_by_day = {0: 21, 7: 6, 8: 4, 20: 18, 21: 5}
    messages = [
        make_message(str(d), *make_subdomains(*range(n)), second=d * DAY)
        for d, n in alerts_by_day.items()
    ]
    expected = [
        ("Pay", MONDAY, 21, 0, None),
        ("Pay", MONDAY + timedelta(7), 6, 21, 2.0),
        ("Pay", MONDAY + timedelta(20), 18, 0, None),
    ]
    check("brand_alert_spikes", expected, cert_messages=messages)


def test_find_abused_parent_domains(check):
    domains = [
        *make_subdomains("a", "b"),
        "zorvane-login.host.test",
        "host.test",
        f"a.{LURE_DOMAIN}",
        f"b.{LURE_DOMAIN}",
    ]
    messages = [make_message("a", *domains), make_message("b", *domains)]
    check(
        "abused_parent_domains",
        [("host.test", 4, 3, 2, 0.75, 75)],
        cert_messages=messages,
    )


def test_find_multi_brand_certificates(check):
    multi_brand_domain = "zorvane.paypal.login.host.test"
    messages = [
        make_message("one name", multi_brand_domain, "paypal.com", seen=None),
        make_message("two names", LURE_DOMAIN, second=9),
        make_message("two names", "zorvane.test", "plain.test"),
        make_message("one brand", LURE_DOMAIN, DOUBLED_LETTER_DOMAIN),
        make_message(None, multi_brand_domain),
    ]
    expected = [
        ("one name", ["Pay", "Zor"], 1, 2, 75, None),
        ("two names", ["Pay", "Zor"], 2, 3, 90, START),
    ]
    check("multi_brand_certificates", expected, cert_messages=messages)


def test_live_alert_exposure(check):
    messages = [
        make_message("to midnight", LURE_DOMAIN),
        make_message(
            "to just before", EXACT_BRAND_DOMAIN, not_after=START_SECOND + DAY - 1
        ),
        make_message(
            "backwards",
            DOUBLED_LETTER_DOMAIN,
            not_before=START_SECOND + 2,
            not_after=START_SECOND + 1,
        ),
        make_message("endless", TYPO_DOMAIN, not_after=None, second=DAY),
    ]
    expected = [
        (MONDAY, "Pay", 2, 1),
        (TUESDAY, "Pay", 1, 1),
        (MONDAY, "Zor", 0, 0),
        (TUESDAY, "Zor", 0, 0),
    ]
    check("live_alert_exposure", expected, cert_messages=messages)


def test_sweep_thresholds(check):
    labels = {
        LURE_DOMAIN: "phishing",
        HOMOGLYPH_DOMAIN: "phishing",
        EXACT_BRAND_DOMAIN: "benign",
        "unseen.test": "phishing",
    }
    metrics_by_max_threshold = {
        45: (4, 2, 1, 0, 2 / 3, 1.0),
        60: (3, 1, 1, 1, 0.5, 0.5),
        65: (2, 1, 1, 1, 0.5, 0.5),
        90: (1, 1, 0, 1, 1.0, 0.5),
        100: (0, 0, 0, 2, None, 0.0),
    }
    check(
        "threshold_sweep",
        [
            (
                t,
                *metrics_by_max_threshold[
                    min(bound for bound in metrics_by_max_threshold if bound >= t)
                ],
            )
            for t in range(15, 101, 5)
        ],
        cert_messages=[
            make_message(
                "a",
                LURE_DOMAIN,
                EXACT_BRAND_DOMAIN,
                TYPO_DOMAIN,
                HOMOGLYPH_DOMAIN,
                "paypal.com",
            )
        ],
        verdicts=[(n, *label, START) for n, label in enumerate(labels.items())],
    )


def test_find_near_miss_domains(check):
    tied_score_domain = "zorvane.paypal.host.test"
    other_brand_alert_domain = "paypal.zorvane.test"
    messages = [
        make_message("a", HOMOGLYPH_DOMAIN, TYPO_DOMAIN, other_brand_alert_domain),
        make_message("b", HOMOGLYPH_DOMAIN, second=5),
        make_message(None, tied_score_domain, seen=None),
    ]
    expected = [
        (HOMOGLYPH_DOMAIN, "Pay", "HOMOGLYPH", 45, 2, START + timedelta(seconds=5)),
        (tied_score_domain, "Pay", "BRAND_ABUSE", 50, 0, None),
    ]
    check("near_miss_domains", expected, cert_messages=messages * 2)


def test_count_allowlist_suppressions(check):
    domains = [
        "paypal.com",
        "zorvane-login.paypal.com",
        "www.eu.paypal.com",
        "notpaypal.com",
    ]
    expected = [
        ("paypal.com", 2, 2, 1),
        ("eu.paypal.com", 1, 1, 0),
        ("zorvane.com", 0, 0, 0),
    ]
    check(
        "allowlist_suppressions",
        expected,
        cert_messages=[make_message("a", *domains)] * 2,
    )


def test_compute_watchlist_change_impact(check):
    revised_brands = [("Pay", "paypall", [EXACT_BRAND_DOMAIN], None), BRANDS[1]]
    expected = [
        (
            DOUBLED_LETTER_DOMAIN,
            "Pay",
            "changed",
            100,
            65,
            "BRAND_ABUSE",
            "BRAND_ABUSE",
        ),
        (EXACT_BRAND_DOMAIN, "Pay", "removed", 65, None, "BRAND_ABUSE", None),
        ("paypal.com", "Pay", "added", None, 60, None, "TYPOSQUATTING"),
    ]
    messages = [
        make_message(
            "a", DOUBLED_LETTER_DOMAIN, EXACT_BRAND_DOMAIN, "paypal.com", "zorvane.test"
        )
    ]
    check(
        "watchlist_change_impact",
        expected,
        cert_messages=messages,
        brands_revised=revised_brands,
    )


def test_find_lure_word_candidates(check):
    target_domains = [
        f"paypal-wallet-wallet-pay-aypa.{host}.shop"
        for host in ("rare", "rare2", "other")
    ]
    other_domains = [
        "paypal-wallet-login.shop",
        "wallet.shop",
        *[f"{n}.shop" for n in range(5)],
    ]
    messages = [
        make_message("a", *target_domains, *other_domains),
        make_message("b", target_domains[0].upper()),
    ]
    check("lure_word_candidates", [("wallet", 3, 5, 2.0)], cert_messages=messages)


def test_sample_alerts_for_review(check):
    domains = sorted(
        make_subdomains(*range(25)),
        key=lambda domain: sha256(f"review:{domain}".encode()).digest(),
    )
    expected = [
        (domain, "Pay", "COMBOSQUATTING", 75, 25, 1.25) for domain in domains[:20]
    ]
    messages = [make_message("a", *domains, TYPO_DOMAIN), make_message("b", *domains)]
    expected += [(TYPO_DOMAIN, "Pay", "TYPOSQUATTING", 60, 1, 1.0)]
    check("review_sample", expected, cert_messages=messages)


def test_find_prefilter_missed_alerts(check):
    messages = [
        make_message("a", "zorvane.test"),
        make_message(None, "zorvane.test", "zorvane.example"),
        make_message("carried along", "zorvane.example", EXACT_BRAND_DOMAIN),
    ]
    # "zorvane" passes the prefilter at edit distance 2 ("zorv-bank") but not at 3 ("zorv-banks").
    check("prefilter_missed_alerts", [], cert_messages=messages)
    expected = [("zorvane.test", "Zor", "BRAND_ABUSE", 65, 2)]
    brands = [BRANDS[0], ("Zor", "zorvane", None, ["zorv-banks"])]
    check(
        "prefilter_missed_alerts", expected, cert_messages=messages * 2, brands=brands
    )


def test_compute_prefilter_token_yield(check):
    domains = [
        EXACT_BRAND_DOMAIN,
        EXACT_BRAND_DOMAIN.upper(),
        TYPO_DOMAIN,
        "paypal.zorvbank.host.test",
        "plain.test",
        None,
    ]
    expected = [
        ("paypal", 4, 1, 3, 3, 0.75),
        ("zorvbank", 1, 0, 0, 0, 0.0),
        ("idle", 0, 0, 0, 0, None),
    ]
    brands = [*BRANDS, ("Idle", "idlebrand", None, ["idle"])]
    messages = [make_message("a", *domains)] * 2
    check("prefilter_token_yield", expected, cert_messages=messages, brands=brands)


def test_audit_landing_files(check):
    line_with_domains = '{"data":{"leaf_cert":{"all_domains":["a.test"]}}}'
    # Include malformed JSON: a truncated line and a line with trailing content.
    lines = [
        ("b.jsonl.gz", n, line, START)
        for n, line in enumerate([line_with_domains, " \t", "{", "1 2"], 1)
    ]
    lines += [
        ("a.jsonl.gz", n, line, START)
        for n, line in enumerate([line_with_domains, "{}", "{}"], 1)
    ]
    expected = [
        ("a.jsonl.gz", 3, 0, 3, 0, None, 2, 1),
        ("b.jsonl.gz", 4, 1, 1, 2, 3, 0, 1),
    ]
    check("landing_file_audit", expected, landing_lines=lines)


def test_compute_log_backlog(check):
    heads = [
        ("behind", True, 5_011),
        ("behind", True, 11),
        ("behind", False, 9_999),
        ("new", True, 50_000),
        ("ahead", True, 5),
        *[("mute", True, None)] * 2,
    ]
    expected = [
        ("behind", 3, 1, 5_011, 10, 5_001, 2),
        ("new", 1, 0, 50_000, None, 20_000, 4),
        ("ahead", 1, 0, 5, 9, 0, 0),
        ("mute", 2, 2, None, None, None, None),
        ("unknown", 0, 0, None, 1, None, None),
    ]
    cursors = [("behind", 10), ("ahead", 9), ("unknown", 1)]
    check("log_backlog", expected, log_heads=heads, log_cursors=cursors)


def test_compute_log_overlap(check):
    fingerprints_by_log = {
        "a": ["1", "2", "2", None],
        "B": ["2", "3", "4"],
        "c": ["5", None],
        None: ["1"],
    }
    messages = [
        make_message(sha, log_name=log)
        for log, shas in fingerprints_by_log.items()
        for sha in shas
    ]
    check("log_overlap", [("B", "a", 3, 2, 1, 0.25)], cert_messages=messages)


def test_score_name_surprisal(check):
    # With two distinct letters, the vocabulary size V is 3. Smoothed bigram probabilities:
    # start -> "a" is 3/5, "a" -> end and "a" -> "b" are 2/5 each, and "b" -> end is 2/4.
    expected = [
        ("a", 2, -log2(3 / 5 * 2 / 5) / 2),
        ("ab", 1, -log2(3 / 5 * 2 / 5 * 2 / 4) / 3),
    ]
    messages = [make_message("x", "a.test", "A.test", "www.a.test", "ab.test", "nodot")]
    check("name_oddness", expected, cert_messages=messages)
