"""Cluster alerting domains by phishing kit.

A kit fills one naming pattern with different brands and words, gets its certificates from one
issuer, and runs in bursts. Domains that share a pattern, issuer and burst are assigned to one kit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.functions.columns import build_any_word_pattern
from mimicwatch.operators.keys import lookup_join
from mimicwatch.settings import Rules
from mimicwatch.sources.scratch import materialize

MAX_INACTIVE_DAYS = 3

# Domains are lowercase, so uppercase letters are safe temporary markers for the placeholders.
_PLACEHOLDERS = {
    "B": "{brand}",
    "T": "{typo}",
    "L": "{lure}",
    "N": "{number}",
    "W": "{word}",
}


def extract_naming_pattern(rules: Rules) -> Column:
    """Return an alert's domain with the TLD removed and its parts replaced by placeholders.

    For the token ``paypal``, ``www.login-pay-pal7.shop.example`` gives
    ``{lure}-{brand}{number}.{word}`` and ``verify.paypa1.example`` gives ``{lure}.{typo}``.
    """
    host = F.regexp_replace("domain", r"\Awww\.(?=.*\.)|\.[^.]*\z", "")
    # Escape each character of the token and allow any number of hyphens between them.
    token_regex = F.regexp_replace(
        F.regexp_replace("token", "(?s).", r"\\Q$0\\E-*"), r"-\*\z", ""
    )
    pattern = F.when(F.col("contains_brand"), F.regexp_replace(host, token_regex, "B"))
    pattern = pattern.otherwise(F.regexp_replace(host, r"[^.]+\z", "T"))
    marker_regexes = {
        "L": build_any_word_pattern(rules.lure_words),
        "N": "[0-9]+",
        "W": "[^A-Z._-]+",
    }
    for marker, regex in marker_regexes.items():
        pattern = F.regexp_replace(pattern, regex, marker)
    for marker, placeholder in _PLACEHOLDERS.items():
        pattern = F.replace(pattern, F.lit(marker), F.lit(placeholder))
    return pattern


def naming_kit_clusters(
    alerts: DataFrame, rules: Rules, max_inactive_days: int = MAX_INACTIVE_DAYS
) -> DataFrame:
    """Assign each alerting domain to a kit, identified by its lexicographically smallest domain.

    A domain's pattern, issuer and day come from its first alert. Domains are sessionized by day: a
    gap of more than ``max_inactive_days`` between new domains starts a new kit. Domains without a
    timestamp are clustered separately.
    """
    alert_features = materialize(
        alerts.select(
            "domain",
            "brand_name",
            F.struct(
                F.col("seen_at").isNull().alias("undated"),
                "seen_at",
                F.negative("threat_score").alias("rank"),
                extract_naming_pattern(rules).alias("pattern"),
                "issuer",
            ).alias("alert"),
        )
    )
    group_keys = ["pattern", "issuer", "undated"]
    domains = (
        alert_features.groupBy("domain")
        .agg(F.min("alert").alias("first"), F.collect_set("brand_name").alias("brands"))
        .selectExpr("domain", "brands", "first.*", "date(first.seen_at) AS day")
    )
    day_window = Window.partitionBy(group_keys).orderBy("day")
    kit_window = Window.partitionBy(*group_keys, "burst")
    daily_activity = (
        domains.withColumn("brand", F.explode("brands"))
        .groupBy(*group_keys, "day")
        .agg(
            F.min("domain").alias("smallest"),
            F.expr("count_if(brand = brands[0]) AS domains"),
            F.collect_set("brand").alias("brands"),
        )
        .withColumn(
            "opens_burst",
            F.datediff("day", F.lag("day").over(day_window)) > max_inactive_days,
        )
        .withColumn("burst", F.count_if("opens_burst").over(day_window))
    )
    kit_columns = {
        "kit": F.min("smallest").over(kit_window),
        "kit_domains": F.sum("domains").over(kit_window),
        "kit_brands": F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("brands").over(kit_window)))
        ),
        "kit_first_day": F.min("day").over(kit_window),
        "kit_last_day": F.max("day").over(kit_window),
    }
    kits = daily_activity.withColumns(kit_columns).select(
        *group_keys, "day", *kit_columns
    )
    return lookup_join(domains, kits, [*group_keys, "day"]).selectExpr(
        "domain", "pattern", "issuer", "seen_at AS first_seen_at", *kit_columns
    )
