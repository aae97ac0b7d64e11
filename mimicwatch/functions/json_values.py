"""Strictly typed accessors for parsed JSON.

Casting a variant coerces freely between numbers, strings and booleans. These helpers return null
on a JSON type mismatch instead, so that a malformed field is not mistaken for a valid one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_string(value: Column) -> Column:
    """Return the variant's text if it is a JSON string, the only type that can be cast to binary."""
    return value.try_cast("binary").cast("string")


def get_json_string(document: Column | str, path: str) -> Column:
    """Extract the JSON string at a case-sensitive path."""
    return F.try_variant_get(document, path, "binary").cast("string")


def get_json_string_array(document: Column | str, path: str) -> Column:
    """Extract the JSON array at a case-sensitive path; non-string elements become null."""
    return F.try_variant_get(document, path, "array<binary>").cast("array<string>")


def get_json_number(document: Column | str, path: str) -> Column:
    """Extract the JSON number at a case-sensitive path as a double."""
    value_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(
        ~value_type.isin("STRING", "BOOLEAN"),
        F.try_variant_get(document, path, "double"),
    )
