"""Validate collector messages and quarantine the malformed ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from mimicwatch.operators.messages import with_rejection_reasons
from mimicwatch.sources.warehouse import Warehouse


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame


def validate_messages(warehouse: Warehouse, messages: DataFrame) -> ValidationResult:
    """Write each full message to the accepted table, or to quarantine with its ``reasons``."""
    validated_df = with_rejection_reasons(messages)
    return ValidationResult(
        warehouse.store(
            "accepted", validated_df.filter("size(reasons) = 0").drop("reasons")
        ),
        warehouse.store("quarantine", validated_df.filter("size(reasons) > 0")),
    )
