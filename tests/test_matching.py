"""Check inline-literal matching (short lists) and join matching (long lists) by brute force."""

import random

import pytest
from pyspark.sql import functions as F

from mimicwatch import Watchlist
from mimicwatch.operators import prefilter, scoring
from mimicwatch.operators.matching import DomainList, TokenList
from tests.support import brute_force
from tests.support.awkward import BRANDS, NAMES
from tests.support.tables import (
    assert_same_rows,
    make_input_df,
    make_message,
    sightings,
)

parametrize_match_strategy = pytest.mark.parametrize(
    "inline_limit", [500, 0], ids=["constants", "joins"]
)


def random_words(seed, count, alphabet="abé😀"):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(count)}
    )


def make_single_column_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


@parametrize_match_strategy
@pytest.mark.parametrize("distance, min_length", [(0, 0), (1, 0), (2, 0), (3, 6)])
def test_tokens_match_by_substring_or_edit_distance(
    spark, inline_limit, distance, min_length
):
    labels = random_words(1, 300) * 2
    tokens = random_words(2, 40)
    token_list = TokenList(
        make_single_column_df(spark, "token", tokens * 2),
        distance,
        min_length,
        inline_limit,
    )
    labels_df = make_single_column_df(spark, "label", [*labels, None])
    matches_df = token_list.matches(
        labels_df, [F.col("label"), F.reverse("label")], F.col("label")
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        (label, token)
        for label in labels
        for token in tokens
        if token in label
        or token in label[::-1]
        or (
            len(token) >= min_length
            and brute_force.levenshtein(label, token) <= distance
        )
    )


@parametrize_match_strategy
def test_domain_list_returns_longest_suffix_match(spark, inline_limit):
    domains = random_words(3, 400, "a%.")
    suffixes = ["a.a", "a.a.a", "%.a", "a", ".a", "a."]
    domain_list = DomainList(
        make_single_column_df(spark, "legit_domain", suffixes * 2), inline_limit
    )
    assert sorted(
        map(
            tuple,
            domain_list.with_longest_cover(
                make_single_column_df(spark, "domain", domains)
            ).collect(),
        )
    ) == [
        (
            domain,
            max(
                (s for s in suffixes if f".{domain}".endswith(f".{s}")),
                key=len,
                default=None,
            ),
        )
        for domain in domains
    ]


def test_character_overlap_pruning_has_no_false_negatives(spark):
    brands = [(token, token, None, None) for token in random_words(4, 30, "abcdé")]
    watchlist = Watchlist(make_input_df(spark, "brands", brands))
    sightings_df = sightings(
        spark,
        make_message("a", *[f"{word}.z" for word in random_words(5, 1500, "abcdé")]),
    )
    unpruned_df = scoring.score(
        scoring.cross_join_brands(sightings_df, watchlist), watchlist.rules, min_score=0
    )
    pruned_df = scoring.score_pairs(sightings_df, watchlist)
    assert_same_rows(pruned_df, unpruned_df.select(pruned_df.columns))


@pytest.mark.parametrize(
    "step",
    [
        prefilter.with_suspect_hits,
        prefilter.candidate_names,
        scoring.first_alerts,
        scoring.score_pairs,
    ],
    ids=lambda step: step.__name__,
)
def test_joined_and_inlined_watchlists_return_same_rows(spark, step):
    messages = [
        make_message("a", *NAMES, *NAMES[::3]),
        make_message("b", "plain.test"),
        make_message("c", all_domains=None),
    ] * 2
    takes_messages = step.__module__ == prefilter.__name__
    input_df = (
        make_input_df(spark, "cert_messages", messages)
        if takes_messages
        else sightings(spark, *messages)
    )
    brands_df = make_input_df(spark, "brands", BRANDS)
    assert_same_rows(
        step(input_df, Watchlist(brands_df, inline_limit=2)),
        step(input_df, Watchlist(brands_df)),
    )


@parametrize_match_strategy
def test_scoring_digest_depends_only_on_fields_that_affect_alerts(spark, inline_limit):
    def compute_digest(*brands):
        return Watchlist(
            make_input_df(spark, "brands", brands), inline_limit=inline_limit
        ).scoring_digest

    brand_one = ("One", "one", ["one.test"], ["one"])
    brand_two = ("Two", "two", ["two.test"], None)
    original = compute_digest(brand_one, brand_two)
    assert (
        compute_digest(brand_two, ("One", "one", ["one.test", None], ["uno"]))
        == original
    )
    assert compute_digest(brand_two, ("One", "uno", ["one.test"], ["one"])) != original
    assert compute_digest(brand_two, ("One", "one", [], ["one"])) != original


def test_duplicates_do_not_count_toward_inline_limit(spark):
    assert DomainList(
        make_single_column_df(spark, "legit_domain", ["a.test"] * 5), inline_limit=2
    ).is_short


@pytest.mark.parametrize(
    "tokens", [[], [""], ["a", "ab", "é😀", "b.", "b.é", "(", "\\E", "b b"]]
)
def test_combined_regex_matches_any_token(spark, tokens):
    texts = random_words(6, 300, ["ab", "b", "é", "😀", ".", "(", "\\E", " "])
    contains_token = TokenList(
        make_single_column_df(spark, "token", tokens), 2
    ).occurs_in(F.col("text"))
    matches = (
        make_single_column_df(spark, "text", texts).filter(contains_token).collect()
    )
    assert sorted(row.text for row in matches) == [
        t for t in texts if any(k in t for k in tokens)
    ]
