"""Find certificates with near-identical domain sets using an exact set-similarity join.

The join uses prefix filtering: with domains ordered from rare to common, two sufficiently similar
sets must share a domain in their prefixes (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Only those pairs are compared, so ubiquitous hosting domains do not
generate candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.functions.columns import set_digest
from mimicwatch.operators.domains import DOMAIN_KEY
from mimicwatch.operators.keys import lookup_join
from mimicwatch.sources.scratch import materialize

MIN_DOMAINS = 8
MIN_JACCARD = Fraction(7, 10)
# Domains in the same log2 frequency bucket are hashed into this many ranks.
_RANKS_PER_MAGNITUDE = 64


def find_similar_certificates(
    sightings: DataFrame,
    min_domains: int = MIN_DOMAINS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Find certificate pairs with at least ``min_domains`` domains each that reach ``min_jaccard``."""
    cert_domains = sightings.filter("cert_sha256 IS NOT NULL").select(*DOMAIN_KEY)
    certificates = materialize(
        cert_domains.distinct()
        .groupBy("cert_sha256")
        .agg(F.count("*").alias("size"), set_digest("domain").alias("set_id"))
        .filter(F.col("size") >= min_domains)
    )
    # Deduplicate identical domain sets so that reissued certificates are compared only once.
    eligible_domains = lookup_join(cert_domains, certificates, ["cert_sha256"])
    domain_sets = materialize(
        eligible_domains.select("set_id", "size", "domain").distinct()
    )

    candidates = _generate_candidate_pairs(domain_sets, min_jaccard)
    overlaps = (
        candidates.join(domain_sets.selectExpr("set_id AS small", "domain"), "small")
        .join(domain_sets.selectExpr("set_id AS large", "domain"), ["large", "domain"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared_domains"))
        .selectExpr(
            "small", "large", "shared_domains", "sizes - shared_domains AS either"
        )
    )
    numerator, denominator = min_jaccard.as_integer_ratio()
    similar_pairs = overlaps.filter(
        f"shared_domains * {denominator} >= either * {numerator}"
    )
    identical_pairs = (
        certificates.select("set_id", "size")
        .distinct()
        .select("set_id", "set_id", "size", "size")
    )

    return (
        similar_pairs.union(identical_pairs)
        .join(certificates.selectExpr("set_id AS small", "cert_sha256 AS one"), "small")
        .hint("rebalance")
        .join(
            certificates.selectExpr("set_id AS large", "cert_sha256 AS other"), "large"
        )
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS sha256_a",
            "greatest(one, other) AS sha256_b",
            "shared_domains",
            "shared_domains / either AS jaccard",
        )
    )


def _generate_candidate_pairs(
    domain_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return candidate pairs of a ``small`` and a ``large`` set, with their summed ``sizes``."""
    rank_expr = f"int(log2(count)) * {_RANKS_PER_MAGNITUDE} + pmod(hash(domain), {_RANKS_PER_MAGNITUDE})"
    domain_ranks = (
        domain_sets.groupBy("domain")
        .count()
        .selectExpr("domain", f"{rank_expr} AS rank")
    )
    ranked_sets = lookup_join(domain_sets, domain_ranks, ["domain"])

    # Window over a set's ranks (a few thousand at most) rather than its domains to bound its size.
    suffix_window = Window.partitionBy("set_id").orderBy(F.desc("rank"))
    suffix_sizes = ranked_sets.groupBy("set_id", "rank").count()
    suffix_sizes = suffix_sizes.select(
        "set_id", "rank", F.sum("count").over(suffix_window).alias("remaining")
    )

    # From the first shared domain on, both sets need enough domains to reach the required overlap.
    numerator, denominator = min_jaccard.as_integer_ratio()
    probe_prefixes = materialize(
        ranked_sets.join(suffix_sizes, ["set_id", "rank"]).filter(
            f"remaining * {denominator} >= size * {numerator}"
        )
    )
    index_prefixes = probe_prefixes.filter(
        f"remaining * {numerator + denominator} >= size * {2 * numerator}"
    )
    return (
        index_prefixes.alias("s")
        .join(probe_prefixes.alias("l"), "domain")
        .filter("(s.size, s.set_id) < (l.size, l.set_id)")
        .filter(
            f"least(s.remaining, l.remaining) * {numerator + denominator} >= (s.size + l.size) * {numerator}"
        )
        .selectExpr(
            "s.set_id AS small", "l.set_id AS large", "s.size + l.size AS sizes"
        )
        .distinct()
    )
