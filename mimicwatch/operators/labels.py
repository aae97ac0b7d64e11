"""Derive labels for tuning and training from analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHISHING = "phishing"
BENIGN = "benign"


def filter_decisive_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keep only phishing and benign verdicts, and lowercase ``domain``."""
    decisive = verdicts.filter(F.col("verdict").isin(PHISHING, BENIGN))
    return decisive.withColumn("domain", F.lower("domain"))


def domain_labels(verdicts: DataFrame) -> DataFrame:
    """Return each domain's latest decisive verdict as ``label``, flagging conflicts as ``disputed``."""
    per_domain = (
        filter_decisive_verdicts(verdicts)
        .groupBy("domain")
        .agg(
            F.max(F.struct("decided_at", "verdict_id", "verdict")).alias("latest"),
            F.count("*").alias("decisions"),
            (F.min("verdict") != F.max("verdict")).alias("disputed"),
        )
    )
    return per_domain.selectExpr(
        "domain",
        "latest.verdict AS label",
        "latest.decided_at",
        "decisions",
        "disputed",
    )
