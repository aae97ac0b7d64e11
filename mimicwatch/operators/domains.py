"""Build the domain table from certificates, with one row per certificate and hostname."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions import hostnames
from mimicwatch.functions.columns import cached_expression
from mimicwatch.operators.keys import first_per_key
from mimicwatch.operators.matching import TokenList

DOMAIN_KEY = ("cert_sha256", "domain")
DOMAIN_COLUMNS = (
    *DOMAIN_KEY,
    "registered_sld",
    "tld",
    "sld_norm",
    "is_wildcard",
    "issuer",
    "not_before",
    "not_after",
    "seen_at",
    "ct_log",
)
_TIEBREAK_COLUMNS = ("ct_log", "issuer", "not_before", "not_after", "tld")


@cached_expression
def _hostname_columns() -> dict[str, Column]:
    name = F.col("name")
    return {
        "domain": hostnames.normalize_domain(name),
        "tld": hostnames.last_label(F.lower(name)),
        "is_wildcard": name.startswith("*."),
    }


@cached_expression
def _sld_columns() -> tuple[Column, Column]:
    sld = hostnames.registered_label(F.col("domain"))
    return sld, hostnames.fold_homoglyphs(F.col("registered_sld"))


def with_sld_columns(df: DataFrame) -> DataFrame:
    """Add ``registered_sld`` (second-last label of ``domain``) and homoglyph-folded ``sld_norm``."""
    sld, normalized_sld = _sld_columns()
    return df.withColumn("registered_sld", sld).withColumn("sld_norm", normalized_sld)


def normalize_domains(certificates: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode ``all_domains`` into one ``DOMAIN_COLUMNS`` row per name, without deduplicating.

    ``certificates`` must have the typed fields produced by ``operators.messages``. The columns
    listed in ``carry`` are passed through.
    """
    exploded = certificates.selectExpr("*", "explode(all_domains) AS name").filter(
        "name IS NOT NULL"
    )
    return with_sld_columns(exploded.withColumns(_hostname_columns())).select(
        *carry, *DOMAIN_COLUMNS
    )


@cached_expression
def sighting_order() -> tuple[Column, ...]:
    """Return the earliest-first sort order, with tie-breakers that keep reruns deterministic."""
    return (
        F.asc_nulls_last("seen_at"),
        F.desc("is_wildcard"),
        *map(F.asc_nulls_last, _TIEBREAK_COLUMNS),
    )


@cached_expression
def earliest_sighting() -> Column:
    """Aggregate to the first row in ``sighting_order``, as a struct of its sort columns."""

    def nulls_last(col_name: str) -> tuple[Column, str]:
        return F.isnull(col_name).alias(f"lacks_{col_name}"), col_name

    wildcards_first = (~F.col("is_wildcard")).alias("is_plain"), "is_wildcard"
    tiebreakers = [
        field for col_name in _TIEBREAK_COLUMNS for field in nulls_last(col_name)
    ]
    return F.min(F.struct(*nulls_last("seen_at"), *wildcards_first, *tiebreakers))


def dedup_domains(sightings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest sighting for each certificate, domain and value of ``within``."""
    # The SLD columns derive from the domain and are cheaper to recompute than to sort and shuffle.
    pruned = sightings.drop("registered_sld", "sld_norm")
    earliest = first_per_key(pruned, [*DOMAIN_KEY, *within], sighting_order())
    return with_sld_columns(earliest).select(sightings.columns)


def search_domains(
    domains: DataFrame, search_terms: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the stored domain rows that contain a ``needle``, within an inclusive date range.

    The date filter is on the table's partition column, so all other partitions are pruned.
    """
    in_range = domains.filter(F.col("seen_date").between(start_date, end_date))
    tokens = TokenList(
        search_terms.select(F.col("needle").alias("token")), max_distance=0
    )
    matches = tokens.matches(in_range, [F.col("domain")])
    return matches.select(
        F.col("token").alias("needle"), *DOMAIN_KEY, "issuer", "seen_at"
    )
