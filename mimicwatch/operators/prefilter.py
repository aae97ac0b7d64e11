"""Coarse collector filter that drops certificates matching no brand before they are landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.columns import cached_expression, once
from mimicwatch.functions.hostnames import (
    normalize_domain,
    main_label,
    normalize_for_matching,
)
from mimicwatch.operators.watchlist import Watchlist


def find_token_hits(names: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Join each ``name`` to every keyword ``token`` that it matches.

    Adds the forms used for comparison: ``d``, the normalized domain; ``dn``, ``d`` further
    normalized for matching; and ``sldn``, the main label of ``dn``. ``keyword_hit`` is true if the
    token occurs in ``d`` or ``dn``, and ``fuzzy_hit`` if it is within the edit distance of ``sldn``.
    """
    rules = watchlist.rules
    domain, normalized, label, token = map(F.col, ("d", "dn", "sldn", "token"))
    forms_df = (
        names.withColumn("d", normalize_domain(F.col("name")))
        .withColumn("dn", normalize_for_matching(domain))
        .withColumn("sldn", main_label(normalized))
    )
    return watchlist.keywords.matches(
        forms_df, [domain, normalized], label
    ).withColumns(
        {
            "keyword_hit": domain.contains(token) | normalized.contains(token),
            "fuzzy_hit": (F.length(token) >= rules.min_fuzzy_keyword_length)
            & (F.levenshtein(label, token, rules.max_edit_distance) >= 0),
        }
    )


def candidate_names(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the distinct names that pass the prefilter, with a flag for each match type."""
    hits = find_token_hits(
        messages.select(F.explode("all_domains").alias("name")), watchlist
    )
    return hits.groupBy("name", "d", "dn", "sldn").agg(
        F.bool_or("keyword_hit").alias("keyword_hit"),
        F.bool_or("fuzzy_hit").alias("fuzzy_hit"),
    )


def with_suspect_hits(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add ``hits``, a non-null array of the matching ``all_domains`` names, unmodified and in order.

    This is a single map-side expression for any number of keywords, so it also supports streaming.
    """
    keywords = watchlist.keywords

    def matches_keyword(forms: Column) -> Column:
        domain, normalized = forms["d"], forms["dn"]
        normalized_match = (normalized != domain) & keywords.occurs_in(normalized)
        return (
            keywords.occurs_in(domain)
            | normalized_match
            | keywords.is_close_to(forms["sldn"])
        )

    hits = F.filter(_build_name_forms(), matches_keyword)["name"]
    return messages.withColumn("hits", once(F.coalesce(hits, F.array())))


def prefilter_certificates(messages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep messages with non-empty ``hits``, without removing their non-matching names."""
    return with_suspect_hits(messages, watchlist).filter("size(hits) > 0")


@cached_expression
def _build_name_forms() -> Column:
    """Map ``all_domains`` to structs of each name and its forms, in steps to compute each once."""
    with_domain = F.transform(
        "all_domains",
        lambda n: F.struct(n.alias("name"), normalize_domain(n).alias("d")),
    )
    with_normalized = F.transform(
        with_domain,
        lambda forms: forms.withField("dn", normalize_for_matching(forms["d"])),
    )
    return F.transform(
        with_normalized, lambda forms: forms.withField("sldn", main_label(forms["dn"]))
    )
