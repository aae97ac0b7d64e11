"""Decode Certificate Transparency log entries (RFC 6962) into certificate messages.

The ``with_`` transformations keep every row and produce nulls for malformed entries, so those can
be counted and never fail a job. All of them are map-side. Entries fetched twice are deduplicated
last, once the kilobytes of base64 have been reduced to a few fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.binary import from_base64, read_uint_be
from mimicwatch.functions.columns import cached_expression, evaluate_fields_once, once
from mimicwatch.functions.x509 import certificate_fields
from mimicwatch.operators.messages import MESSAGE_COLUMNS, MESSAGE_TYPE
from mimicwatch.operators.prefilter import with_suspect_hits
from mimicwatch.operators.watchlist import Watchlist

ENTRY_KEY = ("log_url", "entry_index")
ENTRY_COLUMNS = (*ENTRY_KEY, "log_name", "leaf_input", "extra_data")
X509_ENTRY_TYPE = 0

# Merkle tree leaf layout: (offset, width) of the timestamp and entry type, then the payload offset.
_TIME_FIELD = (2, 8)
_TYPE_FIELD = (10, 2)
_HEADER_BYTES = 12
_LENGTH_BYTES = 3


@cached_expression
def _leaf_column_steps() -> tuple[dict[str, Column], ...]:
    leaf = F.col("_leaf")
    payload = F.col("_payload")
    der_length = F.col("der_length")
    # A precertificate leaf holds only the unsigned body; the full certificate is in extra_data.
    payload_expr = F.when(
        F.col("entry_type") == X509_ENTRY_TYPE, F.substr(leaf, F.lit(_HEADER_BYTES + 1))
    ).otherwise(from_base64(F.col("extra_data")))
    is_complete = F.col("ts_ms").isNotNull() & F.col("entry_type").isNotNull()
    is_complete &= der_length.between(1, F.length(payload) - _LENGTH_BYTES)
    return (
        {"_leaf": once(from_base64(F.col("leaf_input")))},
        {
            "ts_ms": read_uint_be(leaf, *_TIME_FIELD),
            "entry_type": read_uint_be(leaf, *_TYPE_FIELD).cast("int"),
        },
        {"_payload": once(payload_expr)},
        {"der_length": read_uint_be(payload, 0, _LENGTH_BYTES).cast("int")},
        {
            "der": once(
                F.when(is_complete, F.substring(payload, _LENGTH_BYTES + 1, der_length))
            )
        },
        {"sha256": F.sha2("der", 256)},
    )


def with_leaf_fields(entries: DataFrame) -> DataFrame:
    """Add ``ts_ms``, ``entry_type``, ``der_length``, the certificate ``der`` and its ``sha256``."""
    for columns in _leaf_column_steps():
        entries = entries.withColumns(columns)
    return entries.drop("_leaf", "_payload")


def with_certificate_fields(entries: DataFrame) -> DataFrame:
    """Add the leaf fields and parsed certificate fields; ``serial`` is null if parsing fails."""
    return with_leaf_fields(entries).select(
        "*", evaluate_fields_once(certificate_fields(F.col("der")))
    )


def with_message_fields(entries: DataFrame) -> DataFrame:
    """Add the certificate fields, ``seen`` and ``all_domains`` (the sorted, distinct hostnames)."""
    names = F.array_union(F.coalesce("san_dns", F.array()), F.array("subject_cn"))
    return with_certificate_fields(entries).withColumns(
        {
            "all_domains": F.sort_array(
                F.filter(names, lambda name: name.contains("."))
            ),
            "seen": F.col("ts_ms") / 1000,
        }
    )


def with_prefilter_flag(entries: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add the message fields and ``kept``, which is true if the message passes the prefilter."""
    with_hits = with_suspect_hits(with_message_fields(entries), watchlist)
    return with_hits.withColumn("kept", F.size("hits") > 0)


def decode_entries(entries: DataFrame) -> DataFrame:
    """Return the timestamp, type, length and fingerprint of each distinct decodable entry."""
    decoded = with_leaf_fields(entries).filter("der IS NOT NULL")
    return decoded.select(
        *ENTRY_KEY, "ts_ms", "entry_type", "der_length", "sha256"
    ).distinct()


def extract_certificates(entries: DataFrame) -> DataFrame:
    """Return names, issuer and validity for each distinct entry with a well-formed certificate."""
    fields = ("sha256", "san_dns", "subject_cn", "issuer", "not_before", "not_after")
    parsed = with_certificate_fields(entries).filter("serial IS NOT NULL")
    return _deduplicate_entries(parsed.select(*ENTRY_KEY, *fields))


def build_messages(entries: DataFrame) -> DataFrame:
    """Build a flat message for each distinct entry whose certificate has a hostname."""
    with_domains = with_message_fields(entries).filter("size(all_domains) > 0")
    message_type = F.lit(MESSAGE_TYPE).alias("message_type")
    return _deduplicate_entries(
        with_domains.select(*ENTRY_KEY, message_type, *MESSAGE_COLUMNS)
    )


def build_prefiltered_messages(entries: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Build messages for the entries that pass the prefilter. Only these few rows are shuffled."""
    prefiltered = with_prefilter_flag(entries, watchlist).filter("kept")
    return _deduplicate_entries(prefiltered.select(*ENTRY_KEY, *MESSAGE_COLUMNS))


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate on the entry key alone, since rows that share a key are identical."""
    return entries.dropDuplicates(list(ENTRY_KEY))
