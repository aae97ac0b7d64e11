"""Edge-case tests for column functions. The malformed JSON and base64 inputs are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mimicwatch.functions import hostnames, times
from mimicwatch.functions.binary import from_base64, read_uint_be
from mimicwatch.functions.columns import contains_any
from mimicwatch.functions.json_values import (
    get_json_number,
    get_json_string,
    get_json_string_array,
)
from mimicwatch.functions.similarity import jaro_winkler, jaro_winkler_batch
from mimicwatch.operators.messages import parse_json_documents
from tests.support import brute_force


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that an expression over column ``x`` maps each key of ``cases`` to its value."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert [row[0] for row in df.select(expression).collect()] == list(cases.values())


def test_normalize_domain_strips_only_leading_wildcards_and_dots(spark):
    cases = {"*.*.A.b": "a.b", ".É.b.": "é.b.", " *.a": " *.a", "*": "", None: None}
    assert_expression_results(
        spark, "string", hostnames.normalize_domain(F.col("x")), cases
    )


def test_registered_label_counts_empty_labels_and_ignores_public_suffix_rules(spark):
    cases = {"a.b.c": "b", "a.b.": "b", "a..b": "", "shop.co.uk": "co", "nodot": ""}
    assert_expression_results(
        spark, "string", hostnames.registered_label(F.col("x")), cases
    )


def test_homoglyph_folding_keeps_separators_and_normalization_strips_them_after_folding(
    spark,
):
    assert_expression_results(
        spark,
        "string",
        hostnames.fold_homoglyphs(F.col("x")),
        {"0123456789-rn_": "ol2eas6tb9-m_"},
    )
    assert_expression_results(
        spark,
        "string",
        hostnames.normalize_for_matching(F.col("x")),
        {"r-n": "rn", "p4y_rn": "paym"},
    )


def test_epoch_seconds_round_half_away_from_zero_and_are_null_out_of_range(spark):
    cases = {
        0.49999999999999994: datetime(1970, 1, 1),
        0.5: datetime(1970, 1, 1, 0, 0, 1),
        -0.5: datetime(1969, 12, 31, 23, 59, 59),
        1_741_487_400.499: datetime(2025, 3, 9, 2, 30),
        253_402_300_799.4: datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                253_402_300_799.5,
                -62_135_596_800.5,
                float("nan"),
                float("-inf"),
                1e300,
                None,
            ]
        ),
    }
    assert_expression_results(spark, "double", times.from_epoch_seconds("x"), cases)


def test_period_start_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 3, 9, 2, 59, 59, 999_999): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.period_start(F.col("x"), times.HOUR), cases
    )


def test_from_base64_ignores_invalid_characters_but_requires_padding(spark):
    cases = {
        "QUJD": b"ABC",
        "Q\nQ=é=": b"A",
        "": b"",
        **dict.fromkeys(["QQ", "QQ=", "Q===", "QQ==QQ==", None]),
    }
    assert_expression_results(spark, "string", from_base64(F.col("x")), cases)


def test_read_uint_be_returns_null_on_truncation_or_bigint_overflow(spark):
    cases = {
        b"\0\x7f" + b"\xff" * 7: 2**63 - 1,
        b"\0\x80" + bytes(7): None,
        bytes(8): None,
    }
    assert_expression_results(spark, "binary", read_uint_be(F.col("x"), 1, 8), cases)


def test_contains_any_matches_literally_for_short_and_long_lists(spark):
    for words in (["a.b", "c-d"], ["a.b", "c-d", *[f"word{n}" for n in range(50)]]):
        assert_expression_results(
            spark,
            "string",
            contains_any(F.col("x"), words),
            {"xa.by": True, "axb": False, "c-d": True},
        )
    assert_expression_results(
        spark, "string", contains_any(F.col("x"), []), {"a": False}
    )


def test_json_parsing_requires_exactly_one_valid_value(spark):
    valid = ["null", " 1 ", '"a"', "[]", '{"a":[1e3]}\r']
    invalid = [
        "",
        " ",
        "NaN",
        "[1,]",
        "{'a':1}",
        "01",
        '"a\tb"',
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "[1",
        "//\n1",
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in valid + invalid], "line string"
    )
    parsed_df = (
        parse_json_documents(lines_df, "line").filter("v IS NOT NULL").select("line")
    )
    assert [row.line for row in parsed_df.collect()] == valid


def test_json_getters_return_null_on_type_mismatch(spark):
    variant_col = F.parse_json("x")
    assert_expression_results(
        spark,
        "string",
        get_json_string(variant_col, "$"),
        {'"\\u00e9"': "é", "1": None, "true": None, "{}": None},
    )
    assert_expression_results(
        spark,
        "string",
        get_json_number(variant_col, "$"),
        {"1.5E1": 15.0, '"1"': None, "true": None, "[1]": None},
    )
    assert_expression_results(
        spark,
        "string",
        get_json_string_array(variant_col, "$"),
        {'["a",1,null,[]]': ["a", None, None, None], '"a"': None},
    )


def test_jaro_winkler_matches_published_examples(spark):
    cases = {
        "martha,marhta": 96,
        "dixon,dicksonx": 81,
        "pxypal,paypal": 90,
        "a,a": 100,
        "a,": 0,
        ",": 0,
    }
    assert_expression_results(
        spark, "string", jaro_winkler(F.split("x", ",")[0], F.split("x", ",")[1]), cases
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abcé😀\0", max_size=40), st.text("abcé😀", max_size=12)),
        min_size=1,
    )
)
def test_jaro_winkler_batch_matches_brute_force(pairs):
    texts, tokens = (pa.array(column) for column in zip(*pairs))
    assert jaro_winkler_batch(texts, tokens).to_pylist() == [
        brute_force.jaro_winkler(*p) for p in pairs
    ]


@pytest.mark.parametrize(
    "letter", ["\x7f", "\x80", "\xfe", "\xff", "\u8000", "\uffff", "😀"]
)
@pytest.mark.parametrize("length", [2, 127, 128, 300])
def test_jaro_winkler_batch_at_integer_dtype_boundaries(letter, length):
    long_text = ("abc" * length)[: length - 1] + letter
    pairs = [
        (a, b)
        for a in (long_text, long_text[::-1], "ab", "", None)
        for b in (long_text, "ba", None)
    ] * 2
    texts, tokens = (pa.array(column) for column in zip(*pairs))
    assert jaro_winkler_batch(texts, tokens).to_pylist() == [
        brute_force.jaro_winkler(a or "", b or "") for a, b in pairs
    ]
