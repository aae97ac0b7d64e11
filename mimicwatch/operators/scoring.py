"""Score domains against brands, and build the alerts and the analyst triage queue.

A score depends only on the domain and the brand, so pairs that cannot reach the requested score
are pruned map-side first. Only the few remaining pairs are shuffled and sent to Python to compute
their Jaro-Winkler similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.columns import (
    cached_expression,
    contains_any,
    evaluate_fields_once,
)
from mimicwatch.functions.hostnames import remove_hyphens
from mimicwatch.functions.similarity import (
    can_reach_similarity,
    jaro_winkler,
    letter_mask,
    max_common_chars,
)
from mimicwatch.operators.domains import dedup_domains, with_sld_columns
from mimicwatch.operators.keys import repartition_to_max_parallelism, first_per_key
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.settings import SERIOUS_SEVERITIES, Rules

PAIR_KEY = ("domain", "brand_name")
ALERT_KEY = ("cert_sha256", *PAIR_KEY)
# Input columns required by ``score``.
PAIR_COLUMNS = (*PAIR_KEY, "token", "registered_sld", "sld_norm")
FEATURE_COLUMNS = ("edit_dist", "jw_sim", "contains_brand", "has_combo_term")
SCORE_COLUMNS = ("edit_dist", "jw_sim", "attack_type", "threat_score", "severity")
ALERT_COLUMNS = (
    *PAIR_KEY,
    "cert_sha256",
    "issuer",
    "seen_at",
    "not_before",
    "tld",
    *SCORE_COLUMNS,
)
QUEUE_COLUMNS = (
    "severity",
    "attack_type",
    *PAIR_KEY,
    "threat_score",
    "issuer",
    "seen_at",
)
_TOKEN_SIGNATURE_COLUMNS = ("token_size", "token_mask")


def remove_allowlisted(domains: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Drop rows whose ``domain`` is a brand-owned domain or one of its subdomains."""
    with_allowlist_match = watchlist.allowlist.with_longest_cover(domains)
    return with_allowlist_match.filter("legit_domain IS NULL").drop("legit_domain")


def cross_join_brands(domains: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Cross join ``domains`` with all brands, adding ``brand_name`` and ``token``."""
    return watchlist.token_shapes.with_every_term(domains).drop(
        *_TOKEN_SIGNATURE_COLUMNS
    )


def find_similar_pairs(
    domains: DataFrame, watchlist: Watchlist, min_score: int
) -> DataFrame:
    """Return domain-brand pairs that may be similar and reach ``min_score``, with no false negatives."""
    dehyphenated = remove_hyphens(F.col("domain"))
    if min_score > watchlist.rules.best_distant_score:
        return watchlist.scoring_tokens.matches(
            domains, [dehyphenated], F.col("sld_norm")
        )

    signature_cols = {
        "_compact": dehyphenated,
        "_size": F.length("sld_norm"),
        "_mask": letter_mask("sld_norm"),
    }
    pairs = watchlist.token_shapes.with_every_term(
        domains.withColumns(signature_cols), computed=list(signature_cols)
    )
    return pairs.filter(_may_be_similar(watchlist.rules)).drop(
        *signature_cols, *_TOKEN_SIGNATURE_COLUMNS
    )


@cached_expression
def _may_be_similar(rules: Rules) -> Column:
    """Return a predicate that prunes pairs with too few characters in common to match."""
    label, token, label_size, token_size = map(
        F.col, ("sld_norm", "token", "_size", "token_size")
    )
    max_common = max_common_chars(
        label_size, F.col("_mask"), token_size, F.col("token_mask")
    )
    could_be_within_distance = (
        F.greatest(label_size, token_size) - max_common <= rules.max_edit_distance
    )
    within_distance = could_be_within_distance & (
        F.levenshtein(label, token, rules.max_edit_distance) >= 0
    )
    same_first_char = F.left(label, F.lit(1)) == F.left(token, F.lit(1))
    could_be_similar = can_reach_similarity(
        rules.min_similarity, max_common, label_size, token_size, same_first_char
    )
    return F.col("_compact").contains(token) | within_distance | could_be_similar


def find_candidate_pairs(
    domains: DataFrame, watchlist: Watchlist, min_score: int | None = None
) -> DataFrame:
    """Return similar pairs that are not allowlisted; ``min_score`` defaults to the alert threshold."""
    min_score = watchlist.rules.alert_score if min_score is None else min_score
    return remove_allowlisted(
        find_similar_pairs(domains, watchlist, min_score), watchlist
    )


@cached_expression
def has_lure_word(rules: Rules) -> Column:
    """Return whether ``domain`` contains a lure word, even inside another word."""
    return contains_any(F.col("domain"), rules.lure_words)


def with_pair_features(
    pairs: DataFrame, rules: Rules, has_lure: Column | None = None
) -> DataFrame:
    """Add the four similarity features for each domain and brand token.

    Pass ``has_lure`` to reuse a ``has_lure_word`` column computed before the join with brands.
    """
    label, token = F.col("sld_norm"), F.col("token")
    has_lure = has_lure_word(rules) if has_lure is None else has_lure
    features = F.struct(
        F.levenshtein(label, token).alias("edit_dist"),
        jaro_winkler(label, token).alias("jw_sim"),
        F.contains(remove_hyphens(F.col("domain")), token).alias("contains_brand"),
        has_lure.alias("has_combo_term"),
    )
    return pairs.select("*", evaluate_fields_once(features))


def compute_brand_pair_features(domains: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute similarity features for every distinct non-allowlisted domain against every brand."""
    distinct_domains = (
        remove_allowlisted(domains, watchlist).select("domain").distinct()
    )
    enriched_domains = with_sld_columns(
        repartition_to_max_parallelism(distinct_domains)
    ).withColumn("_lure", has_lure_word(watchlist.rules))
    pairs = cross_join_brands(enriched_domains, watchlist)
    return with_pair_features(pairs, watchlist.rules, F.col("_lure")).select(
        *PAIR_KEY, *FEATURE_COLUMNS
    )


def is_lookalike() -> Column:
    """Return whether the label has homoglyphs and, once normalized, is within one edit of the brand."""
    return F.expr("sld_norm != registered_sld AND edit_dist <= 1")


@cached_expression
def resembles(rules: Rules) -> Column:
    """Return whether a pair matches by substring, edit distance or Jaro-Winkler similarity."""
    within_distance = F.col("edit_dist") <= rules.max_edit_distance
    return (
        F.col("contains_brand")
        | within_distance
        | (F.col("jw_sim") >= rules.min_similarity)
    )


@cached_expression
def attack_type(rules: Rules) -> Column:
    """Classify the attack technique from a pair's features."""
    brand_attack_type = F.when(F.col("has_combo_term"), "COMBOSQUATTING").otherwise(
        "BRAND_ABUSE"
    )
    distance = F.col("edit_dist")
    return (
        F.when(F.col("contains_brand"), brand_attack_type)
        .when(distance.between(1, rules.max_edit_distance), "TYPOSQUATTING")
        .when(is_lookalike() & (distance == 0), "HOMOGLYPH")
        .otherwise("FUZZY_MATCH")
    )


@cached_expression
def threat_score(rules: Rules) -> Column:
    """Sum the points of each signal that a pair triggers, capped at ``rules.max_score``."""
    distance = F.col("edit_dist")
    typo_points = rules.typo_points - rules.points_lost_per_edit * distance
    signals = [
        (F.col("contains_brand"), rules.brand_points),
        (F.col("has_combo_term"), rules.lure_points),
        (distance.between(1, rules.max_edit_distance), typo_points),
        (is_lookalike(), rules.lookalike_points),
        (F.col("jw_sim") >= rules.min_similarity, rules.similarity_points),
    ]
    total = sum(condition.cast("int") * points for condition, points in signals)
    return F.least(total, F.lit(rules.max_score))


@cached_expression
def severity(rules: Rules) -> Column:
    """Map a pair's ``threat_score`` to a severity level."""
    points = F.col("threat_score")
    return (
        F.when(points >= rules.critical_score, "CRITICAL")
        .when(points >= rules.high_score, "HIGH")
        .otherwise("MEDIUM")
    )


def score(pairs: DataFrame, rules: Rules, min_score: int | None = None) -> DataFrame:
    """Score similar pairs and keep those that reach ``min_score`` (default: the alert threshold).

    Adds the feature columns, ``attack_type``, ``threat_score`` and ``severity``.
    """
    similar_pairs = with_pair_features(pairs, rules).filter(resembles(rules))
    return (
        similar_pairs.withColumns(
            {"attack_type": attack_type(rules), "threat_score": threat_score(rules)}
        )
        .filter(
            f"threat_score >= {rules.alert_score if min_score is None else min_score}"
        )
        .withColumn("severity", severity(rules))
    )


def score_pairs(
    domains: DataFrame, watchlist: Watchlist, min_score: int = 0
) -> DataFrame:
    """Return one scored row per distinct domain and similar brand."""
    if min_score > watchlist.rules.best_distant_score:
        pairs = (
            find_candidate_pairs(domains, watchlist, min_score)
            .select(*PAIR_COLUMNS)
            .distinct()
        )
    else:
        # A threshold this low requires a cross join with all brands, so deduplicate domains first.
        distinct_domains = with_sld_columns(
            repartition_to_max_parallelism(domains.select("domain").distinct())
        )
        pairs = find_candidate_pairs(distinct_domains, watchlist, min_score).select(
            *PAIR_COLUMNS
        )
    return score(pairs, watchlist.rules, min_score)


def alerting_pairs(domains: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the scored pairs that reach the alert threshold."""
    return score_pairs(domains, watchlist, watchlist.rules.alert_score)


def alerts(domains: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return one alert per input row and matching brand. Needs no shuffle and supports streaming."""
    return score(find_candidate_pairs(domains, watchlist), watchlist.rules)


def first_alerts(sightings: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute ``alerts(dedup_domains(sightings))``, deduplicating only the candidate pairs."""
    earliest_pairs = dedup_domains(
        find_candidate_pairs(sightings, watchlist), within=["brand_name"]
    )
    return score(earliest_pairs, watchlist.rules)


def is_serious() -> Column:
    """Return whether an alert's severity is high enough for it to be shared."""
    return F.col("severity").isin(*SERIOUS_SEVERITIES)


def get_latest_alerts(alerts_df: DataFrame) -> DataFrame:
    """Return the latest alert for each domain and brand."""
    latest_first = [F.desc_nulls_last("seen_at"), F.asc_nulls_last("cert_sha256")]
    return first_per_key(alerts_df, PAIR_KEY, latest_first)


def triage_queue(alerts_df: DataFrame) -> DataFrame:
    """Return the latest alerts in triage order: highest score first, then most recent."""
    # Break ties on the key so that many equal scores and timestamps do not skew the sort partitions.
    sort_order = [F.desc("threat_score"), F.desc_nulls_last("seen_at"), *PAIR_KEY]
    return get_latest_alerts(alerts_df).select(*QUEUE_COLUMNS).orderBy(*sort_order)
