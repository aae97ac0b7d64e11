"""Analytics tests with extreme slice, sketch and group sizes. Domain names are synthetic."""

import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from mimicwatch.analytics import (
    classifier,
    coverage,
    ingest,
    kits,
    reissues,
    sketches,
    timelines,
)
from mimicwatch.operators import scoring
from mimicwatch.operators.domains import dedup_domains
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.scratch import ScratchSpace
from tests.support.awkward import awkward_tables
from tests.support.tables import (
    assert_same_rows,
    make_message,
    collect_rows,
    sightings,
    write_tables,
)

DAY = 86_400


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="module")
def inputs(spark, awkward):
    return Inputs(spark, awkward.path)


@pytest.mark.parametrize("slices, seconds", [(60, 1), (1, 10**9)])
def test_timelines_are_independent_of_slice_size(awkward, inputs, slices, seconds):
    renewals_df = timelines.certificate_renewals(
        dedup_domains(inputs.sightings), slices=slices
    )
    assert_same_rows(renewals_df, awkward.rows("certificate_renewals"))
    periods_df = timelines.indicator_validity_periods(
        inputs.alerts, slice_seconds=seconds
    )
    assert_same_rows(periods_df, awkward.rows("indicator_validity_periods"))


def test_renewals_track_same_second_burst_across_slices(spark):
    burst = [
        make_message(f"{n:03}", "hot.test", second=DAY * (n // 200)) for n in range(201)
    ]
    renewals = timelines.certificate_renewals(
        sightings(spark, *burst), slices=8
    ).collect()
    actual = sorted(
        (row.position, row.previous_sha256, row.recent_certificates) for row in renewals
    )
    assert actual == [(n + 1, f"{n - 1:03}", max(n + 1, 200)) for n in range(1, 201)]


@pytest.mark.parametrize("slices", [3, 90])
def test_renewals_handle_ties_nulls_empty_strings_and_duplicates(spark, slices):
    rng = random.Random(3)
    start = datetime(2025, 3, 8, 12)
    times = [
        start + timedelta(seconds=n)
        for n in (0, 0, 0, 1, DAY, DAY + 1, DAY + 2, 5 * DAY)
    ]
    domains = ["hot.test"] * 30 + [
        "",
        "",
        None,
        None,
        *(f"{n}.test" for n in range(30)),
    ]
    choices = domains, [*times, None], [*map(str, range(40)), "", None]
    keys = [tuple(map(rng.choice, choices)) for _ in range(300)]
    issuers = {key: rng.choice(["A", "B", None]) for key in keys}
    rows = [(*key, issuers[key]) for key in keys + keys[:20]]

    expected = []
    for domain in set(domains):
        history = sorted(
            row[1:] for row in rows if row[0] == domain and None not in row[:3]
        )
        for position, (previous, (seen_at, sha256, issuer)) in enumerate(
            zip(history, history[1:]), start=2
        ):
            gap = (seen_at - previous[0]).total_seconds()
            issuer_changed = issuer != previous[2]
            recent_count = sum(
                seen_at - timedelta(days=1) <= other[0] <= seen_at for other in history
            )
            expected.append(
                (
                    domain,
                    sha256,
                    position,
                    seen_at,
                    previous[1],
                    gap,
                    issuer_changed,
                    recent_count,
                )
            )

    schema = "domain string, seen_at timestamp_ntz, cert_sha256 string, issuer string"
    renewals_df = timelines.certificate_renewals(
        spark.createDataFrame(rows, schema), slices=slices
    )
    assert sorted(map(tuple, renewals_df.collect())) == sorted(expected)


@pytest.mark.parametrize("count", [0, 100])
def test_renewals_materialize_each_certificate_only_once(spark, count):
    df = sightings(
        spark, *[make_message(f"{n}", f"{n // 2}.test", second=n) for n in range(count)]
    )
    with patch.object(
        timelines, "materialize", wraps=timelines.materialize
    ) as materialize_spy:
        assert timelines.certificate_renewals(df, slices=4).count() == count // 2
    assert (
        sum(call.args[0].count() for call in materialize_spy.call_args_list) < count + 4
    )


@pytest.mark.parametrize("block_size", [1, 7])
def test_index_gaps_are_independent_of_block_size(awkward, inputs, block_size):
    assert_same_rows(
        ingest.log_index_gaps(inputs.entries, block_size),
        awkward.rows("log_index_gaps"),
    )


def test_covering_logs_match_when_fully_distributed(inputs):
    distributed_df = coverage.choose_covering_logs(inputs.messages, local_rows=0)
    assert_same_rows(distributed_df, coverage.choose_covering_logs(inputs.messages))


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_similar_certificates_match_brute_force(spark, threshold):
    rng = random.Random(5)
    domain_sets = {
        f"c{n:03}": set(rng.sample(range(15), rng.randrange(8, 15))) for n in range(120)
    }
    df = sightings(
        spark,
        *[
            make_message(sha, *[f"{n}.test" for n in domain_ids])
            for sha, domain_ids in domain_sets.items()
        ],
    )
    pairs_df = reissues.find_similar_certificates(df, min_jaccard=threshold).select(
        "sha256_a", "sha256_b"
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b)
        for a, b in combinations(domain_sets, 2)
        if len(domain_sets[a] & domain_sets[b])
        >= threshold * len(domain_sets[a] | domain_sets[b])
    ]


def test_large_sketches_are_bounded_accurate_and_ignore_duplicates(spark):
    domains_df = spark.range(200_000).selectExpr(
        "string(id) AS domain",
        "'log' AS ct_log",
        "timestamp_ntz'2025-03-03' + make_interval(0, 0, 0, id % 2) AS seen_at",
    )
    sketches_df, duplicate_sketches_df = (
        sketches.build_daily_domain_sketches(df)
        for df in (domains_df, domains_df.union(domains_df).repartition(3))
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 70_000
    estimates = collect_rows(
        sketches.estimate_distinct_domains(sketches_df)
        .drop("name_rows")
        .orderBy("seen_date")
    )
    assert [row["week_domains"] for row in estimates] == pytest.approx(
        [100_000, 200_000], rel=0.05
    )
    assert_same_rows(
        sketches.estimate_distinct_domains(duplicate_sketches_df).drop("name_rows"),
        estimates,
    )


def test_finds_frequent_parent_domains_when_cardinality_exceeds_sketch_capacity(spark):
    parent_expr = "if(id % 1000 = 0, 'heavy', if(id % 2100 = 1, 'light', string(id)))"
    (row,) = sketches.find_frequent_parent_domains(
        spark.range(500_000).selectExpr(f"{parent_expr} || '.test' AS domain")
    ).collect()
    assert row.parent == "heavy.test" and abs(row.name_rows - 500) <= 250


def test_kits_span_brands_but_split_on_issuer_pattern_and_time_gap(spark, watchlist):
    df = sightings(
        spark,
        make_message("a", "login-pay-pal7.shop.test"),
        make_message("b", "www.verify-hellobank42.cloud.example", second=3 * DAY),
        make_message("c", "secure-paypal1.host.test", second=7 * DAY),
        make_message("d", "auth-paypal2.host.test", issuer="Other CA"),
        make_message("e", "verify.paypa1.test"),
    )
    kits_df = kits.naming_kit_clusters(
        scoring.first_alerts(df, watchlist), watchlist.rules
    )
    brand_pattern = "{lure}-{brand}{number}.{word}"
    assert sorted(
        map(tuple, kits_df.select("kit", "pattern", "kit_brands").distinct().collect())
    ) == [
        ("auth-paypal2.host.test", brand_pattern, ["PayPal"]),
        ("login-pay-pal7.shop.test", brand_pattern, ["Hello bank!", "PayPal"]),
        ("secure-paypal1.host.test", brand_pattern, ["PayPal"]),
        ("verify.paypa1.test", "{lure}.{typo}", ["PayPal"]),
    ]


def test_classifier_learns_keyword_missing_from_rules_and_is_reproducible(
    spark, watchlist
):
    domains = [
        f"paypal-{word}{n}.test" for word in ("wallet", "alumni") for n in range(40)
    ]
    features_df = classifier.build_domain_features(
        sightings(spark, make_message("a", *domains)), watchlist
    )
    labelled_df = features_df.withColumn(
        "label", F.expr("if(contains(domain, 'wallet'), 'phishing', 'benign')")
    )
    examples_df = spark.createDataFrame(labelled_df.toArrow())
    is_held_out = F.col("domain").contains("3")

    def fit_and_score(num_partitions):
        model = classifier.train(
            examples_df.filter(~is_held_out).repartition(num_partitions)
        )
        return classifier.predict(model, examples_df.filter(is_held_out))

    first_df = fit_and_score(1)
    second_df = fit_and_score(5)
    assert classifier.compute_roc_auc(first_df, "probability", "rule_score") == {
        "probability": 1.0,
        "rule_score": 0.5,
    }
    probabilities = [
        dict(df.select("domain", "probability").collect())
        for df in (first_df, second_df)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-4)


@pytest.mark.parametrize("labels", [[], ["phishing"]])
def test_classifier_trains_with_fewer_than_two_classes(spark, labels):
    examples_df = spark.createDataFrame(
        [(["a"], label) for label in labels], "traits array<string>, label string"
    )
    # Counting materialized rows must not prevent the session from serializing a model for tasks.
    unseen_df, _ = ScratchSpace(spark).keep_counting(
        spark.sql("SELECT array('b') AS traits")
    )
    assert (
        0.5
        <= classifier.predict(classifier.train(examples_df), unseen_df)
        .first()
        .probability
        < 1
    )


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rows = [
        ("benign", 0.1),
        ("benign", 0.5),
        ("phishing", 0.5),
        ("phishing", 0.500000001),
    ]
    examples_df = spark.createDataFrame(rows, "label string, belief double")
    assert classifier.compute_roc_auc(examples_df, "belief") == {"belief": 3.5 / 4}
