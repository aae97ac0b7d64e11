"""Detect threats that the scoring rules miss by design.

The rules compare domains verbatim, treat the second-to-last label as the registered label, and
trust all subdomains of brand-owned domains. Each analysis here relaxes one of those assumptions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.columns import once
from mimicwatch.functions.hostnames import parent_domain
from mimicwatch.functions.scripts import transliterate_to_latin
from mimicwatch.operators.domains import with_sld_columns
from mimicwatch.operators.keys import first_per_key
from mimicwatch.operators.scoring import (
    PAIR_KEY,
    alerts,
    find_similar_pairs,
    remove_allowlisted,
    score,
)
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.scratch import materialize

# Second-level labels under which each country-code TLD accepts registrations.
_REGISTRY_LABELS = {
    "ar": "com net org",
    "at": "co or",
    "au": "com edu gov id net org",
    "br": "com gov net org",
    "cn": "com gov net org",
    "co": "com net",
    "es": "com nom org",
    "fr": "asso com gouv nom tm",
    "hk": "com net org",
    "id": "co my or web",
    "il": "co org",
    "in": "co net org",
    "jp": "ac co go ne or",
    "kr": "co ne or",
    "ma": "co net",
    "mx": "com gob org",
    "ng": "com org",
    "nz": "co net org",
    "pl": "com net org",
    "sg": "com net",
    "tr": "com gen net org",
    "tw": "com org",
    "ua": "com in org",
    "uk": "ac co gov ltd me net org plc",
    "za": "co net org",
}
TWO_PART_SUFFIXES = tuple(
    f"{label}.{tld}"
    for tld, labels in _REGISTRY_LABELS.items()
    for label in labels.split()
)


def find_unicode_lookalikes(
    sightings: DataFrame,
    watchlist: Watchlist,
    confusables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find punycode, accented or non-Latin domains that would alert if transliterated to Latin.

    ``confusables`` extends and overrides the default mappings of ``transliterate_to_latin``.
    """
    idn_sightings = sightings.filter(
        "contains(domain, 'xn--') OR octet_length(domain) > length(domain)"
    )
    latin_domain = once(transliterate_to_latin(F.col("rootless"), confusables or {}))
    return _find_missed_alerts(
        _exclude_brand_owned_domains(idn_sightings, watchlist).withColumn(
            "read_as", latin_domain
        ),
        watchlist,
    )


def find_suffix_lookalikes(
    sightings: DataFrame,
    watchlist: Watchlist,
    suffixes: Sequence[str] = TWO_PART_SUFFIXES,
) -> DataFrame:
    """Find domains under a two-part suffix that would alert if the preceding label were scored."""
    domain = F.rtrim("domain", F.lit("."))
    suffix_matches = sightings.filter(
        parent_domain(domain).isin(list(suffixes)) & ~domain.isin(list(suffixes))
    )
    shortened_domain = F.regexp_replace("rootless", r"\.[^.]*(\.[^.]*)\z", "$1")
    return _find_missed_alerts(
        _exclude_brand_owned_domains(suffix_matches, watchlist).withColumn(
            "read_as", shortened_domain
        ),
        watchlist,
    )


def unexpected_issuers(
    sightings: DataFrame,
    watchlist: Watchlist,
    min_certs_per_issuer: int = 10,
    days: int = 7,
) -> DataFrame:
    """Find certificates for a brand-owned domain from an issuer it has never used before.

    These domains never alert, but a sudden change of CA is a typical sign of a hijacked domain or a
    misissued certificate. A new issuer is flagged only if the domain has a stable history, with an
    average of at least ``min_certs_per_issuer`` earlier certificates per issuer. Returns every
    certificate the new issuer signs for the domain in its first ``days`` days, with the counts of
    earlier certificates and issuers.
    """
    brand_owned = watchlist.allowlist.with_longest_cover(sightings).withColumn(
        "issuer", F.trim("issuer")
    )
    columns = ("legit_domain", "cert_sha256", "issuer", "seen_at")
    valid_sightings = brand_owned.select(*columns).dropna().filter("issuer != ''")
    certificates = materialize(
        first_per_key(valid_sightings, columns[:2], ["seen_at", "issuer"])
    )

    issuer_first_seen = certificates.groupBy("legit_domain", "issuer").agg(
        F.min("seen_at").alias("debut")
    )
    earlier_certs = certificates.selectExpr(
        "legit_domain", "issuer AS earlier_issuer", "seen_at"
    )
    history = issuer_first_seen.join(earlier_certs, "legit_domain").filter(
        "seen_at < debut"
    )
    unexpected_issuers = (
        history.groupBy(*issuer_first_seen.columns)
        .agg(
            F.count("*").alias("earlier_certificates"),
            F.count_distinct("earlier_issuer").alias("earlier_issuers"),
        )
        .filter(
            F.col("earlier_certificates")
            >= min_certs_per_issuer * F.col("earlier_issuers")
        )
    )
    flagged_certs = certificates.join(unexpected_issuers, ["legit_domain", "issuer"])
    return flagged_certs.filter(f"seen_at < debut + make_dt_interval({days})").drop(
        "debut"
    )


def _exclude_brand_owned_domains(
    sightings: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Return each distinct non-allowlisted ``domain`` and its ``rootless`` form (no trailing dot)."""
    domains = sightings.select(F.col("domain").alias("written")).distinct()
    trimmed_domains = domains.withColumn("domain", F.rtrim("written", F.lit(".")))
    return remove_allowlisted(trimmed_domains, watchlist).toDF("domain", "rootless")


def _find_missed_alerts(candidates: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return domain-brand pairs that alert on the normalized ``read_as`` but not on ``domain``.

    The allowlist is not applied to ``read_as``: an exact spoof of a brand-owned domain is the most
    severe case.
    """
    candidates = materialize(candidates)
    rules = watchlist.rules
    normalized_df = with_sld_columns(
        candidates.selectExpr("domain AS written", "read_as AS domain")
    )
    scored_pairs = score(
        find_similar_pairs(normalized_df, watchlist, rules.alert_score), rules
    ).selectExpr(
        "written AS domain",
        "domain AS read_as",
        "brand_name",
        "attack_type",
        "threat_score",
        "severity",
    )
    return scored_pairs.join(
        alerts(with_sld_columns(candidates), watchlist), list(PAIR_KEY), "left_anti"
    )
