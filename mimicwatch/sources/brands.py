"""Read the watchlist and its rules from manually maintained JSON files."""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from mimicwatch.settings import Rules
from mimicwatch.sources.files import Location
from mimicwatch.sources.inputs import BRAND_SCHEMA


def read_brands(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read brands from a JSON array, defaulting to the bundled list of French banks.

    The file is read once, eagerly, so a job sees a consistent list even if it is edited mid-run.
    """
    if path is None:
        text = (files("mimicwatch.sources") / "default_brands.json").read_text(
            encoding="utf-8"
        )
    else:
        text = Location(spark, path).read_text()
    schema = ArrayType(StructType.fromDDL(BRAND_SCHEMA))
    return spark.tvf.inline(F.from_json(F.lit(text), schema, {"mode": "FAILFAST"}))


def read_rules(spark: SparkSession, path: str | None = None) -> Rules:
    """Return the default rules with any overrides from the JSON object at ``path``."""
    overrides = json.loads(Location(spark, path).read_text()) if path else {}
    if "lure_words" in overrides:
        overrides["lure_words"] = tuple(overrides["lure_words"])
    return Rules(**overrides)
