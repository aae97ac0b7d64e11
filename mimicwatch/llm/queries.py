"""Ready-to-run jobs that apply the corpus operators to a directory of Parquet tables.

Each job takes ``(spark, data_dir)``, applies one operator to all of ``documents`` and returns one
row per document. Large results are reduced to counts and SHA-256 digests, so that two runs, or two
versions of a corpus, can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.llm import bpe
from mimicwatch.llm.decontamination import find_contamination
from mimicwatch.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from mimicwatch.llm.language import fit_language_model, identify_languages
from mimicwatch.llm.licenses import scan_licenses
from mimicwatch.llm.pii import find_personal_data
from mimicwatch.llm.pii_patterns import PATTERN_KINDS
from mimicwatch.llm.quality import assess_quality, fit_line_model
from mimicwatch.llm.sharding import assign_hilbert_shards
from mimicwatch.llm.substring_dedup import remove_repeated_words
from mimicwatch.llm.suffix_dedup import remove_repeated_bytes
from mimicwatch.operators.keys import repartition_small_scan
from mimicwatch.sources.scratch import materialize

VOCABULARY_FILE_NAME = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the multilingual BPE ranks from a local directory, by default ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE_NAME)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII pattern matches per document and list all ``spans``, including the model's."""
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _digest(format_spans(pattern_spans)).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with its highest detection confidence as ``score``."""

    def format_distinct_labels(labels: Column | str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_distinct_labels("phrases.label").alias("base_labels"),
        format_distinct_labels(F.concat("phrases.label", "detections.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(words=3, percent=90))


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and size."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_hilbert_shards(
        materialize(doc_metadata), ["lang", "source", "size"], shards=8
    ).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and summarise the result per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and summarise the result per document."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are in ten-word windows shared with ``benchmark`` items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and the filter result, using a line model trained on ``labels``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels)
    return assess_quality(_read_documents(spark, data_dir), model).drop(
        "boilerplate_lines"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), read_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that even a single small file uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), splits_per_core=0.5
    )


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def _total_span_length(spans: str) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
