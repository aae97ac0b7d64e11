"""Turn raw documents into tokens for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``, and processes all of ``docs``. Every stage except the last preserves
its input columns, including extra columns of any name. Only ``doc_id`` and ``text`` are inspected,
and both are nullable. Texts are never truncated, and empty input produces empty output.

Run it as ``python corpus_pipeline.py DATA RESULT``, or pass the same arguments to ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.llm.bpe import encode
from mimicwatch.llm.decontamination import drop_contaminated
from mimicwatch.llm.jaccard import SimilarityConfig, drop_near_duplicates
from mimicwatch.llm.pii import redact
from mimicwatch.llm.quality import fit_line_model, quality
from mimicwatch.llm.queries import read_table, read_vocabulary
from mimicwatch.operators.keys import repartition_small_scan
from mimicwatch.session import build_session
from mimicwatch.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or largely boilerplate.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(quality("text", fit_line_model(training_docs, labels))["kept"])


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Null ids sort last,
    and ties are broken by hash. Duplicate rows collapse into one. Null and empty texts never match
    and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changes.

    No rows are dropped, and null and empty texts are unchanged.
    """
    redacted_df = docs.select(
        F.struct("*").alias("row"), redact("text").alias("redacted")
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    if "n_chars" in columns:
        is_changed = F.col("redacted") != columns["text"]
        columns["n_chars"] = F.when(is_changed, F.length("redacted")).otherwise(
            columns["n_chars"]
        )
    columns["text"] = F.col("redacted")
    return redacted_df.select(*(column.alias(name) for name, column in columns.items()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, their byte ``offsets``, and ``n_tokens``.

    No rows are dropped, and null and empty texts produce no tokens.
    """
    return encode(docs, read_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokens of the remaining documents.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never recomputes an earlier stage. Each checkpoint is deleted once the next
    one is written.
    """
    docs = repartition_small_scan(
        read_table(spark, sf_dir, "documents"), splits_per_core=0.5
    )
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchSpace(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("result", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.result)
