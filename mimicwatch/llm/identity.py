"""Composite keys that identify documents whose ids may be null or duplicated.

The key consists of ``doc``, the id with null mapped to the maximum long value, and ``variant``, a
hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def select_with_doc_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the document key, ``text`` (empty if null) and any ``extra_columns``."""
    text = F.coalesce("text", F.lit(""))
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return docs.select(
        "doc_id",
        non_null_id.alias("doc"),
        F.xxhash64(text).alias("variant"),
        text.alias("text"),
        *extra_columns,
    )
