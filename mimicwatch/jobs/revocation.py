"""Build requests asking certificate authorities to revoke certificates with serious alerts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.hostnames import normalize_domain
from mimicwatch.operators.decode import ENTRY_KEY, with_message_fields
from mimicwatch.operators.domains import with_sld_columns
from mimicwatch.operators.keys import semi_join, lookup_join
from mimicwatch.operators.scoring import alerts, is_serious
from mimicwatch.operators.watchlist import Watchlist
from mimicwatch.sources.scratch import ScratchSpace
from mimicwatch.sources.warehouse import Warehouse

# A precertificate and its final certificate share this key and are revoked together.
REQUEST_KEY = ("issuer", "serial")


def store_revocation_requests(
    warehouse: Warehouse, entries: DataFrame, watchlist: Watchlist, valid_at: datetime
) -> DataFrame:
    """Write a request for each certificate that has a serious alert and is unexpired at ``valid_at``.

    Each request contains the ``serious_domains`` and their ``max_score``, the ``fingerprints``, the
    number of ``other_domains`` that revocation would also affect, and the earliest log entry as
    evidence. The output is partitioned by issuer, so each issuer's requests can be sent separately.
    """
    cutoff = valid_at.replace(tzinfo=valid_at.tzinfo or timezone.utc).timestamp()
    unexpired_df = with_message_fields(entries).filter(F.col("not_after") >= cutoff)
    with ScratchSpace(warehouse.spark, "revocation") as scratch:
        columns = (*REQUEST_KEY, *ENTRY_KEY, "sha256", "seen", "all_domains")
        certificates = scratch.keep(unexpired_df.select(*columns))
        serious_df = alerts(
            with_sld_columns(_explode_domains(certificates)), watchlist
        ).filter(is_serious())
        serious_df = scratch.keep(
            serious_df.groupBy(*REQUEST_KEY).agg(
                F.sort_array(F.collect_set("domain")).alias("serious_domains"),
                F.max("threat_score").alias("max_score"),
            )
        )
        details_df = (
            _explode_domains(semi_join(certificates, serious_df, REQUEST_KEY))
            .groupBy(*REQUEST_KEY)
            .agg(
                F.sort_array(F.collect_set("sha256")).alias("fingerprints"),
                F.count_distinct("domain").alias("domains"),
                F.min(F.struct("seen", *ENTRY_KEY)).alias("proof"),
            )
        )
        # The slug is readable and path-safe; the hash suffix separates issuers with the same slug.
        issuer_slug = "left(regexp_replace(lower(issuer), '[^a-z0-9]+', '-'), 40)"
        requests_df = lookup_join(details_df, serious_df, REQUEST_KEY).selectExpr(
            *REQUEST_KEY,
            "serious_domains",
            "fingerprints",
            "max_score",
            "domains - size(serious_domains) AS other_domains",
            "proof.log_url",
            "proof.entry_index",
            f"concat_ws('-', {issuer_slug}, left(sha2(issuer, 256), 16)) AS recipient",
        )
        return warehouse.store("revocation_requests", requests_df, "recipient").drop(
            "recipient"
        )


def _explode_domains(certificates: DataFrame) -> DataFrame:
    exploded_df = certificates.withColumn("name", F.explode("all_domains")).drop(
        "all_domains"
    )
    return exploded_df.withColumn("domain", normalize_domain(F.col("name")))
