"""Threat hunting jobs that look beyond individual alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mimicwatch.analytics import (
    blind_spots,
    hunting,
    kits,
    oddness,
    reissues,
    timelines,
)
from mimicwatch.operators.domains import dedup_domains, normalize_domains
from mimicwatch.operators.messages import typed_fields
from mimicwatch.sources.inputs import Inputs


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerting domains into campaigns by shared certificates."""
    return hunting.campaign_clusters(Inputs(spark, data_dir).alerts)


def lookalike_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the labels of alerting domains into families linked by an edit distance of one."""
    return hunting.lookalike_families(Inputs(spark, data_dir).alerting_pairs)


def pivot_from_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains transitively linked to confirmed phishing through shared certificates."""
    inputs = Inputs(spark, data_dir)
    return hunting.pivot_from_confirmed(
        inputs.sightings, inputs.watchlist, inputs.labels
    )


def sibling_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-alerting domains that share a certificate with an alerting domain."""
    inputs = Inputs(spark, data_dir)
    return hunting.sibling_domains(inputs.sightings, inputs.watchlist)


def certificate_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each domain's consecutive certificates to detect rapid reissue and issuer changes."""
    return timelines.certificate_renewals(
        dedup_domains(Inputs(spark, data_dir).sightings)
    )


def similar_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-domain certificates that were reissued with a near-duplicate set of names."""
    return reissues.find_similar_certificates(Inputs(spark, data_dir).sightings)


def name_oddness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the surprisal of each registered label relative to all other labels."""
    return oddness.name_oddness(Inputs(spark, data_dir).sightings)


def naming_kit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerting domains across brands by naming pattern, issuer and timing."""
    inputs = Inputs(spark, data_dir)
    return kits.naming_kit_clusters(inputs.alerts, inputs.watchlist.rules)


def unicode_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookalikes that evade the rules using punycode, diacritics or homoglyphs."""
    inputs = Inputs(spark, data_dir)
    sightings = normalize_domains(
        typed_fields(inputs.messages.union(inputs.table("idn_messages")))
    )
    confusables = dict(inputs.table("confusable_letters").collect())
    return blind_spots.find_unicode_lookalikes(sightings, inputs.watchlist, confusables)


def suffix_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookalikes that evade the rules using a two-part public suffix such as co.uk."""
    inputs = Inputs(spark, data_dir)
    return blind_spots.find_suffix_lookalikes(inputs.sightings, inputs.watchlist)


def unexpected_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certificates for a brand's own domains from an issuer it has not used before."""
    inputs = Inputs(spark, data_dir)
    return blind_spots.unexpected_issuers(inputs.sightings, inputs.watchlist)
