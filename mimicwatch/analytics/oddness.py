"""A character trigram model of domain labels, for detecting anomalies beyond the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.operators.keys import repartition_to_max_parallelism
from mimicwatch.sources.scratch import materialize


def name_oddness(sightings: DataFrame) -> DataFrame:
    """Score each registered label by its mean trigram surprisal, in bits per character."""
    labels = materialize(
        sightings.select("domain", "registered_sld")
        .distinct()
        .groupBy("registered_sld")
        .agg(F.count("*").alias("domains"))
        .filter("registered_sld != ''")
    )
    trigrams = _extract_trigrams(repartition_to_max_parallelism(labels))
    scored = trigrams.join(fit_trigram_model(trigrams), "triple")
    return scored.groupBy("registered_sld", "domains").agg(
        F.avg("bits").alias("oddness")
    )


def fit_trigram_model(trigrams: DataFrame) -> DataFrame:
    """Compute the surprisal in ``bits`` of each trigram's last symbol given its first two.

    Probabilities use add-one (Laplace) smoothing.
    """
    counts = materialize(trigrams.groupBy("triple").count())
    # Every character and the end marker appear as the last symbol of some trigram.
    vocab_size = counts.agg(F.expr("count(DISTINCT right(triple, 1))")).scalar()
    context_count = F.sum("count").over(Window.partitionBy(F.expr("left(triple, 2)")))
    return counts.select(
        "triple",
        F.log2((context_count + vocab_size) / (F.col("count") + 1)).alias("bits"),
    )


def _extract_trigrams(labels: DataFrame) -> DataFrame:
    # Labels never contain dots, so a dot can serve as both the start and the end marker.
    # Its position in the trigram distinguishes the two.
    positions = labels.withColumn(
        "start", F.expr("explode(sequence(1, length(registered_sld) + 1))")
    )
    return positions.withColumn(
        "triple", F.expr("substring('..' || registered_sld || '.', start, 3)")
    )
