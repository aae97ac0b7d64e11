"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from mimicwatch import Watchlist
from mimicwatch.operators import decode, prefilter, scoring
from mimicwatch.operators.domains import normalize_domains
from mimicwatch.operators.keys import lookup_join, repartition_small_scan
from mimicwatch.operators.messages import extract_fields, build_raw_rows, typed_fields
from mimicwatch.sources.archive import read_archive
from mimicwatch.sources.inputs import Inputs
from tests.support.session import settings
from tests.support.tables import make_input_df

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(scope="module")
def inputs(spark, captured):
    return Inputs(spark, captured / "sf0.001")


@pytest.fixture(scope="module")
def names(inputs):
    return normalize_domains(typed_fields(inputs.table("cert_messages")))


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scoring_has_one_arrow_udf_and_no_shuffle_or_join(plan, inputs, names):
    plan_text = plan(scoring.alerts(names, inputs.watchlist))
    assert not re.search("Exchange|Join|Cartesian", plan_text)
    assert plan_text.count("EvalPython") == plan_text.count("ArrowEvalPython") == 1


def test_prefilter_has_no_shuffle_join_or_python_udf(plan, inputs):
    plan_text = plan(
        prefilter.prefilter_certificates(
            inputs.table("cert_messages"), inputs.watchlist
        )
    )
    assert not re.search("Exchange|Join|Python", plan_text)


@pytest.mark.parametrize("keywords", [20, 2_000])
def test_entries_are_parsed_once_and_filtered_before_shuffle(
    spark, plan, inputs, keywords
):
    brands_df = make_input_df(
        spark, "brands", [("A", "a", None, [f"brand{n}" for n in range(keywords)])]
    )
    plan_text = plan(
        decode.build_prefiltered_messages(
            inputs.table("log_entries"), Watchlist(brands_df)
        )
    )
    assert [
        plan_text.count(node) for node in ("FileScan", "EvalPython", "Exchange")
    ] == [1, 1, 1]
    assert (
        plan_text.index("Exchange")
        < plan_text.index("Filter")
        < plan_text.index("ArrowEvalPython")
    )


def test_range_predicates_are_pushed_down_to_archive_scan(spark, plan, inputs):
    ranges_df = spark.sql(
        "SELECT 'log' AS log_url, 10L AS start_index, 20L AS end_index"
    )
    plan_text = plan(read_archive(ranges_df, inputs.table("log_entries")), "formatted")
    assert "GreaterThanOrEqual(entry_index,10), LessThan(entry_index,20)" in plan_text


def test_json_lines_are_parsed_once(plan, inputs):
    assert (
        plan(
            normalize_domains(
                extract_fields(build_raw_rows(inputs.table("landing_lines")))
            )
        ).count("parseJson")
        == 1
    )


def test_deduplication_reduces_hot_keys_before_each_shuffle(plan, inputs, names):
    plan_text = plan(
        scoring.get_latest_alerts(scoring.first_alerts(names, inputs.watchlist))
    )
    assert (
        len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text))
        == plan_text.count("Exchange")
        == 2
    )


def test_score_pairs_prunes_columns_and_deduplicates_before_pairing(
    plan, inputs, names
):
    plan_text = plan(scoring.score_pairs(names, inputs.watchlist))
    pairing_subplan = plan_text[plan_text.rindex("Generate inline") :]
    assert re.search(r"HashAggregate\(keys=\[domain#\d+\]", pairing_subplan)
    assert "ReadSchema: struct<all_domains:array<string>>" in plan_text


def test_lure_terms_are_matched_per_domain_not_per_brand(plan, inputs, names):
    plan_text = plan(scoring.compute_brand_pair_features(names, inputs.watchlist))
    per_pair_plan, per_domain_plan = plan_text.rsplit("Generate inline", 1)
    assert "connexion" in per_domain_plan and "connexion" not in per_pair_plan


@pytest.mark.parametrize(
    "step", [scoring.alerts, scoring.score_pairs], ids=lambda step: step.__name__
)
def test_codegen_methods_stay_below_jit_size_limit(spark, plan, inputs, names, step):
    with settings(spark, adaptive_enabled=False):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(step(names, inputs.watchlist), "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_lookup_join_with_own_aggregate_splits_skewed_partition(spark, plan):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id", "if(id % 3 = 0, -1, id) AS key"
    )
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_advisoryPartitionSizeInBytes="64k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
        adaptive_skewJoin_skewedPartitionFactor=2,
    ):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan(joined_df)


def test_only_scans_with_few_splits_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    few_splits_df, many_splits_df = (
        spark.range(100, numPartitions=splits) for splits in (1, cores + 1)
    )
    assert (
        repartition_small_scan(few_splits_df, splits_per_core=1).rdd.getNumPartitions()
        == cores
    )
    assert repartition_small_scan(many_splits_df, splits_per_core=1) is many_splits_df
