"""Convert certificate messages between flat columns, nested JSON and typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.functions.columns import once
from mimicwatch.functions.json_values import (
    get_json_number,
    get_json_string,
    get_json_string_array,
)
from mimicwatch.functions.times import from_epoch_seconds, utc_now

MESSAGE_TYPE = "certificate_update"
MESSAGE_COLUMNS = (
    "sha256",
    "all_domains",
    "issuer",
    "not_before",
    "not_after",
    "seen",
    "log_name",
)

# Schema of one JSON line in a landing file.
MESSAGE_SCHEMA = """
    message_type string,
    data struct<
        leaf_cert: struct<
            all_domains: array<string>,
            sha256: string,
            issuer: struct<O: string>,
            not_before: bigint,
            not_after: bigint
        >,
        seen: double,
        source: struct<name: string>
    >
"""
# Matches very long numbers, very large exponents and escapes that may be unpaired surrogates.
_VARIANT_UNSAFE_PATTERN = (
    r"(?:\A|[\s:,\[])-?(?:[0-9.]{19}|[0-9.]++[eE][-+]?[0-9]{3})|\\u[dD][89a-fA-F]"
)


def nest_messages(messages: DataFrame) -> DataFrame:
    """Convert flat messages to ``MESSAGE_SCHEMA``. JSON has no NaN or infinity, so both become null."""
    issuer = F.struct(F.col("issuer").alias("O")).alias("issuer")
    data = F.struct(
        F.struct("all_domains", "sha256", issuer, "not_before", "not_after").alias(
            "leaf_cert"
        ),
        F.when(F.abs("seen") < float("inf"), F.col("seen")).alias("seen"),
        F.struct(F.col("log_name").alias("name")).alias("source"),
    )
    return messages.select(
        F.lit(MESSAGE_TYPE).alias("message_type"), data.alias("data")
    )


def flatten_messages(nested_df: DataFrame) -> DataFrame:
    """Flatten messages nested by ``nest_messages``, preserving any other columns."""
    return nested_df.selectExpr(
        "* EXCEPT (message_type, data)",
        "data.leaf_cert.sha256",
        "data.leaf_cert.all_domains",
        "data.leaf_cert.issuer.O AS issuer",
        "data.leaf_cert.not_before",
        "data.leaf_cert.not_after",
        "data.seen",
        "data.source.name AS log_name",
    )


def parse_json_documents(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``v``, null unless it is exactly one JSON value."""
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array with its hash as a sentinel, which parses as the second element only if the
    # text is a single value.
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("v", "$[1]", "string") == sentinel
    value = F.when(is_single_value, F.try_variant_get("v", "$[0]", "variant"))
    return df.withColumn("v", once(wrapped)).withColumn("v", once(value))


def build_raw_rows(lines: DataFrame) -> DataFrame:
    """Build raw table rows by parsing each valid ``line`` into ``v`` and adding ``loaded_at``.

    The rare lines that a variant may not store losslessly are also preserved in ``exact_text``.
    """
    valid_df = parse_json_documents(lines, "line").filter("v IS NOT NULL")
    exact_text = F.when(F.col("line").rlike(_VARIANT_UNSAFE_PATTERN), F.col("line"))
    return valid_df.withColumns(
        {"exact_text": exact_text, "loaded_at": utc_now()}
    ).drop("line")


def extract_fields(raw_df: DataFrame) -> DataFrame:
    """Replace the variant ``v`` with typed certificate fields, null where missing or mistyped."""
    leaf_path = "$.data.leaf_cert"
    timestamp_paths = {
        "not_before": f"{leaf_path}.not_before",
        "not_after": f"{leaf_path}.not_after",
        "seen_at": "$.data.seen",
    }
    extracted_df = raw_df.withColumns(
        {
            "cert_sha256": get_json_string("v", f"{leaf_path}.sha256"),
            "issuer": get_json_string("v", f"{leaf_path}.issuer.O"),
            **{
                name: get_json_number("v", path)
                for name, path in timestamp_paths.items()
            },
            "ct_log": get_json_string("v", "$.data.source.name"),
            "all_domains": get_json_string_array("v", f"{leaf_path}.all_domains"),
        }
    )
    return extracted_df.withColumns(
        {name: from_epoch_seconds(name) for name in timestamp_paths}
    ).drop("v")


def typed_fields(messages: DataFrame) -> DataFrame:
    """Rename and cast flat message columns to match the output of ``extract_fields``."""
    renamed_df = messages.withColumnsRenamed(
        {"sha256": "cert_sha256", "seen": "seen_at", "log_name": "ct_log"}
    )
    timestamp_cols = ("not_before", "not_after", "seen_at")
    return renamed_df.withColumns(
        {name: from_epoch_seconds(name) for name in timestamp_cols}
    )


def with_rejection_reasons(messages: DataFrame) -> DataFrame:
    """Validate flat messages against the collector's format, listing failed checks in ``reasons``."""
    domains = F.col("all_domains")
    checks = {
        "fingerprint": F.col("sha256").rlike(r"\A[0123456789abcdef]{64}\z"),
        "names": (F.size(domains) > 0)
        & F.forall(domains, lambda domain: domain.contains(".")),
        "issuer": F.col("issuer") != "",
        "validity": F.col("not_before") <= F.col("not_after"),
        "seen": from_epoch_seconds("seen").isNotNull(),
        "log": F.col("log_name") != "",
    }
    failures = [
        F.when(is_valid, None).otherwise(reason) for reason, is_valid in checks.items()
    ]
    return messages.withColumn("reasons", once(F.array_compact(F.array(*failures))))
