"""Reports for tuning the watchlist, the lure words and the alert threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.functions.columns import char_ngrams
from mimicwatch.functions.hostnames import remove_hyphens
from mimicwatch.operators.domains import DOMAIN_KEY, normalize_domains
from mimicwatch.operators.keys import first_per_key, lookup_join, top_per_key
from mimicwatch.operators.labels import BENIGN, PHISHING
from mimicwatch.operators.messages import typed_fields
from mimicwatch.operators.prefilter import find_token_hits, with_suspect_hits
from mimicwatch.operators.scoring import (
    PAIR_COLUMNS,
    PAIR_KEY,
    alerting_pairs,
    find_candidate_pairs,
    find_similar_pairs,
    has_lure_word,
    remove_allowlisted,
    score,
    score_pairs,
)
from mimicwatch.operators.watchlist import Watchlist, flatten_allowlist
from mimicwatch.sources.scratch import materialize

THRESHOLDS = range(15, 101, 5)


def prefilter_missed_alerts(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the alerting pairs that would be missed because the prefilter drops all their messages."""
    pairs_df = materialize(
        alerting_pairs(normalize_domains(typed_fields(messages)), watchlist)
    )
    # Most alerting domains pass the prefilter on their own, so check only the others' messages.
    direct_hits_df = find_token_hits(
        pairs_df.selectExpr("domain", "domain AS name"), watchlist
    )
    unmatched_df = materialize(pairs_df.join(direct_hits_df, "domain", "left_anti"))
    domains_df = normalize_domains(typed_fields(messages), carry=["all_domains"])
    unmatched_messages_df = lookup_join(
        domains_df.select(*DOMAIN_KEY, "all_domains"), unmatched_df, ["domain"]
    )
    grouped = with_suspect_hits(unmatched_messages_df, watchlist).groupBy(
        *PAIR_KEY, "attack_type", "threat_score"
    )
    # Wrap the fingerprint in a struct so that null counts as one more distinct certificate.
    counts_df = grouped.agg(
        F.bool_or(F.size("hits") > 0).alias("kept"),
        F.count_distinct(F.struct("cert_sha256")).alias("lost_alerts"),
    )
    return counts_df.filter("NOT kept").drop("kept")


def prefilter_token_yield(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Count the distinct names that each prefilter token matches, and how many of them alert."""
    names_df = messages.select(F.explode("all_domains").alias("name"))
    hits_df = find_token_hits(names_df, watchlist).selectExpr(
        "name", "d AS domain", "token", "keyword_hit"
    )
    alerting_df = alerting_pairs(normalize_domains(typed_fields(messages)), watchlist)
    # After ``distinct`` a name has at most one row per token.
    outcomes_df = (
        hits_df.distinct()
        .withColumn("tokens", F.count("*").over(Window.partitionBy("name")))
        .join(
            alerting_df.selectExpr("domain", "true AS alerts").distinct(),
            "domain",
            "left",
        )
        .unionByName(watchlist.keywords.table.select("token"), allowMissingColumns=True)
    )
    counts_df = outcomes_df.groupBy("token").agg(
        F.count("name").alias("names_hit"),
        F.expr("count_if(NOT keyword_hit) AS fuzzy_only"),
        F.expr("count_if(tokens = 1) AS sole_hits"),
        F.count("alerts").alias("alerted"),
    )
    return counts_df.withColumn("alert_share", F.try_divide("alerted", "names_hit"))


def threshold_sweep(
    sightings: DataFrame,
    watchlist: Watchlist,
    labels: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Compute alert volume, precision and recall against analyst labels at each threshold."""
    scores_df = score_pairs(sightings, watchlist, min(thresholds)).select(
        "domain", "threat_score"
    )
    labels = materialize(labels.select("domain", "label"))
    matched_labels_df = lookup_join(sightings.select("domain"), labels, ["domain"])
    domains_df = (
        scores_df.unionByName(matched_labels_df, allowMissingColumns=True)
        .groupBy("domain")
        .agg(
            F.max("threat_score").alias("best"),
            F.bool_or(F.col("label") == PHISHING).alias("phishing"),
            F.bool_or(F.col("label") == BENIGN).alias("benign"),
        )
    )
    # Apply the thresholds to a histogram of a few dozen rows; a placeholder keeps it non-empty.
    placeholder_df = sightings.sparkSession.range(1).selectExpr(
        "NULL", "NULL", "NULL", "0"
    )
    histogram_df = (
        domains_df.groupBy("best", "phishing", "benign").count().union(placeholder_df)
    )
    exploded_df = histogram_df.withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    )
    counts_df = exploded_df.groupBy("threshold").agg(
        F.expr("sum(if(best >= threshold, count, 0)) AS flagged"),
        F.expr("sum(if(best >= threshold AND phishing, count, 0)) AS true_positives"),
        F.expr("sum(if(best >= threshold AND benign, count, 0)) AS false_positives"),
        F.expr(
            "sum(if(best >= threshold, 0, if(phishing, count, 0))) AS false_negatives"
        ),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
    )


def near_miss_domains(
    sightings: DataFrame, watchlist: Watchlist, min_score: int = 45
) -> DataFrame:
    """Return domains whose highest score is at least ``min_score`` but below the alert threshold."""
    pairs_df = (
        find_candidate_pairs(sightings, watchlist, min_score)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count_distinct("cert_sha256").alias("certificates"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )
    sort_order = [F.desc("threat_score"), "edit_dist", "brand_name"]
    best_match_df = first_per_key(
        score(pairs_df, watchlist.rules, min_score), ["domain"], sort_order
    )
    near_miss_df = best_match_df.filter(
        F.col("threat_score") < watchlist.rules.alert_score
    )
    return near_miss_df.select(
        *PAIR_KEY, "attack_type", "threat_score", "certificates", "last_seen_at"
    )


def allowlist_suppressions(sightings: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Count the domains that each allowlist entry suppresses, those that would otherwise alert,
    and those that would alert for a brand other than their owner."""
    rules = watchlist.rules
    domains_df = sightings.select("domain", "registered_sld", "sld_norm")
    allowlisted_df = watchlist.allowlist.with_longest_cover(domains_df).filter(
        "legit_domain IS NOT NULL"
    )
    suppressed_df = materialize(allowlisted_df.distinct())
    owned_domains_df = flatten_allowlist(watchlist.brands).toDF("brand_name", "owned")
    would_alert_df = (
        score(find_similar_pairs(suppressed_df, watchlist, rules.alert_score), rules)
        .join(owned_domains_df, "brand_name", "left")
        .groupBy("legit_domain", *PAIR_KEY)
        .agg(
            F.expr("count_if(endswith('.' || domain, '.' || owned)) = 0 AS is_foreign")
        )
    )
    combined_df = would_alert_df.unionByName(
        suppressed_df, allowMissingColumns=True
    ).unionByName(watchlist.allowlist.table, allowMissingColumns=True)
    domain_flags_df = combined_df.groupBy("legit_domain", "domain").agg(
        F.bool_or("is_foreign").alias("is_foreign")
    )
    return domain_flags_df.groupBy("legit_domain").agg(
        F.count("domain").alias("domains"),
        F.count("is_foreign").alias("would_alert"),
        F.count_if("is_foreign").alias("cross_brand"),
    )


def watchlist_change_impact(
    sightings: DataFrame, old_watchlist: Watchlist, new_watchlist: Watchlist
) -> DataFrame:
    """Return the alerting pairs that a revised watchlist would add, remove or score differently."""
    old_pairs_df, new_pairs_df = (
        alerting_pairs(sightings, watchlist).selectExpr(
            *PAIR_KEY,
            f"threat_score AS {prefix}_score",
            f"attack_type AS {prefix}_type",
        )
        for prefix, watchlist in (("old", old_watchlist), ("new", new_watchlist))
    )
    change_type = F.expr(
        """CASE WHEN old_score IS NULL THEN 'added'
                WHEN new_score IS NULL THEN 'removed'
                WHEN old_score != new_score OR old_type != new_type THEN 'changed' END"""
    )
    joined_df = old_pairs_df.join(new_pairs_df, list(PAIR_KEY), "full")
    return joined_df.select(
        *PAIR_KEY,
        change_type.alias("change"),
        "old_score",
        "new_score",
        "old_type",
        "new_type",
    ).filter("change IS NOT NULL")


def lure_word_candidates(
    sightings: DataFrame,
    watchlist: Watchlist,
    min_length: int = 4,
    min_targets: int = 3,
) -> DataFrame:
    """Find words that often co-occur with a brand in domains that have no known lure word.

    ``lift`` is the ratio of a word's frequency in those domains to its frequency in all domains.
    """
    tokens = watchlist.scoring_tokens
    domain = F.col("domain")
    domains_df = sightings.select("domain")
    brand_matches_df = remove_allowlisted(
        tokens.matches(domains_df, [remove_hyphens(domain)]), watchlist
    )
    target_flags_df = brand_matches_df.select(
        "domain", (~has_lure_word(watchlist.rules)).alias("is_target")
    )
    grouped = target_flags_df.union(domains_df.selectExpr("domain", "false")).groupBy(
        "domain"
    )

    words = F.regexp_extract_all(
        domain, F.lit(rf"(?s)[a-z]{{{min_length},}}+(?=.*\.)"), 0
    )
    # Add an empty-string sentinel word to every domain, so its row holds the overall totals.
    counts_df = materialize(
        grouped.agg(F.bool_or("is_target").alias("is_target"))
        .withColumn("word", F.explode(F.array_union(words, F.array(F.lit("")))))
        .groupBy("word")
        .agg(
            F.count_if("is_target").alias("target_domains"),
            F.count("*").alias("total_domains"),
        )
        .filter(F.col("target_domains") >= min_targets)
    )
    target_rate = F.col("target_domains") / F.col("total_domains")
    baseline_rate = counts_df.filter("word = ''").agg(F.max(target_rate)).scalar()

    ngram_sizes_df = tokens.table.withColumn(
        "size", F.expr("explode(sequence(0, length(token)))")
    )
    token_ngrams_df = ngram_sizes_df.select(
        F.explode(char_ngrams(F.col("token"), F.col("size"))).alias("word")
    )
    brand_words_df = tokens.matches(counts_df.select("word"), [F.col("word")]).select(
        "word"
    )
    candidates_df = counts_df.join(
        token_ngrams_df.union(brand_words_df), "word", "left_anti"
    )
    return candidates_df.withColumn("lift", target_rate / baseline_rate)


def review_sample(
    pairs: DataFrame, per_stratum: int = 20, salt: str = "review:"
) -> DataFrame:
    """Return a deterministic sample of alerting pairs, stratified by brand and attack type.

    ``weight`` is the stratum size divided by its sample size. Pairs are selected by a hash of their
    domain, so the sample changes little as the queue grows.
    """
    stratum_cols = ["brand_name", "attack_type"]
    pairs = materialize(pairs.select(*PAIR_KEY, "attack_type", "threat_score"))
    domain_hash = F.sha2(F.concat(F.lit(salt), "domain"), 256)
    sample_df = top_per_key(pairs, stratum_cols, [domain_hash], per_stratum, "rank")
    stratum_sizes_df = pairs.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sample_df.join(stratum_sizes_df, stratum_cols).select(
        *pairs.columns, "stratum_size", weight.alias("weight")
    )
