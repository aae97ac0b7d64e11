"""Exact Jaccard similarity join over the word shingles of documents.

1. Count shingles across the corpus and compute each document's signatures with ``prefixes``. A
   document with too many corpus-unique shingles gets no signatures and is pruned from the join.
2. Deduplicate identical shingle sets, so that exact duplicates are never expanded into pairs.
3. Verify the sets that share a signature with ``set_join``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    sliding_reduce,
    to_struct_array,
    segment_sums,
    window_starts,
)
from mimicwatch.llm.census import (
    GlobalKeyCounts,
    KeyOccurrences,
    releasing_shuffles,
    map_with_global_counts,
)
from mimicwatch.llm.identity import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    select_with_doc_key,
)
from mimicwatch.llm.prefixes import compute_prefix_signatures
from mimicwatch.llm.set_join import (
    find_all_links,
    find_linked_components,
    with_component,
)
from mimicwatch.llm.texts import split_words
from mimicwatch.operators.keys import first_per_key, lookup_join
from mimicwatch.sources.scratch import ScratchSpace, materialize

_BYTES_PER_SHINGLE = 6
_SIGNATURE_SCHEMA = """
    doc long, variant long, size int, shared int, tokens array<long>,
    signatures array<struct<signature: long, reach: int, indexed: boolean>>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent``. ``class_starts`` holds the document frequency thresholds at which shingles
    are indexed in pairs and in triples. These affect performance only, never the result.
    """

    words: int = 5
    percent: int = 80
    class_starts: Sequence[int] = (256, 8192)

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or min(self.class_starts, default=2) < 2
        ):
            raise ValueError(
                "need words >= 1, 0 < percent <= 100, and classes that start above 1"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and is null only if
    every id in the component is null.

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than one shingle yields a single shingle. A null or blank text has no
    shingles and matches nothing.
    """
    groups = select_with_doc_key(docs).join(
        _assign_groups(docs, similarity), DOC_KEY_COLUMNS
    )
    return groups.select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        _doc_id_from_key(F.col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by a hash of the text, then by a hash of the row. Each document without words
    forms its own group.
    """
    representative_keys = (
        _assign_groups(docs, similarity)
        .filter(F.struct(*DOC_KEY_COLUMNS) == F.col("first"))
        .select(*DOC_KEY_COLUMNS)
    )
    row_counts = (
        select_with_doc_key(docs)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .join(representative_keys, DOC_KEY_COLUMNS)
    )
    row_counts = materialize(row_counts)
    keyed_rows = select_with_doc_key(docs, F.struct("*").alias("row")).select(
        *DOC_KEY_COLUMNS, "row"
    )
    unique_rows, duplicate_rows = (
        keyed_rows.join(row_counts.filter(condition), DOC_KEY_COLUMNS, "left_semi")
        for condition in ("count = 1", "count > 1")
    )
    if not row_counts.filter("count > 1").isEmpty():
        unique_rows = unique_rows.union(
            first_per_key(
                duplicate_rows,
                DOC_KEY_COLUMNS,
                [F.xxhash64(F.col("row").cast("string"))],
            )
        )
    return unique_rows.select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``other_id`` and ``jaccard``, with the smaller id first.

    These are the edges behind ``find_near_duplicate_groups``. Among documents with identical
    shingle sets, the first is the representative, and the rest are paired only with it, at 1.0.
    Each pair of distinct similar sets is listed once. The output can be quadratic (a thousand
    mutually similar texts yield half a million pairs), so prefer the groups unless you need pairs.
    """
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        doc_digests, distinct_sets = _deduplicate_sets(docs, similarity, scratch)
        doc_key = F.struct(*DOC_KEY_COLUMNS)
        links = (
            find_all_links(distinct_sets, similarity.percent)
            .join(distinct_sets.select("node", doc_key).toDF("node", "one"), "node")
            .join(
                distinct_sets.select("node", doc_key).toDF("other_node", "other"),
                "other_node",
            )
        )
        exact_duplicates = (
            doc_digests.select(
                "digest", doc_key.alias("other"), F.lit(1.0).alias("jaccard")
            )
            .join(distinct_sets.select("digest", doc_key.alias("one")), "digest")
            .filter("one != other")
        )
        pairs = links.unionByName(exact_duplicates, allowMissingColumns=True).select(
            _doc_id_from_key(F.least("one", "other")).alias("doc_id"),
            _doc_id_from_key(F.greatest("one", "other")).alias("other_id"),
            "jaccard",
        )
        return materialize(pairs)


def _doc_id_from_key(doc_key: Column) -> Column:
    return F.nullif(doc_key["doc"], F.lit(NULL_ID_SENTINEL))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's key, shingle count (``size``) and smallest group key (``first``)."""
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        doc_digests, distinct_sets = _deduplicate_sets(docs, similarity, scratch)
        set_components = with_component(
            distinct_sets,
            find_linked_components(distinct_sets, similarity.percent, scratch),
        )
        representatives = set_components.groupBy("component").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        )
        set_representatives = lookup_join(
            set_components.select("digest", "component"), representatives, ["component"]
        )
        singletons = doc_digests.filter("digest IS NULL").select(
            *DOC_KEY_COLUMNS, "size", F.struct(*DOC_KEY_COLUMNS).alias("first")
        )
        return materialize(
            singletons.union(
                doc_digests.join(set_representatives, "digest").select(
                    singletons.columns
                )
            )
        )


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of each document's shingle set, and a table of the distinct sets.

    The digest is null if the set cannot match any other. The table of distinct sets holds the first
    document for each digest, in the schema that ``set_join`` expects.
    """

    def extract_shingle_keys(chunk: pa.RecordBatch) -> KeyOccurrences:
        shingles, _ = _build_shingle_sets(chunk["text"], similarity.words)
        return KeyOccurrences(shingles, np.ones(len(shingles), np.int8))

    compute_signatures = partial(_compute_document_signatures, similarity=similarity)
    doc_signatures = map_with_global_counts(
        docs,
        extract_shingle_keys,
        _BYTES_PER_SHINGLE,
        compute_signatures,
        _SIGNATURE_SCHEMA,
    )
    digest = F.expr("struct(xxhash64(1, tokens) AS low, xxhash64(2, tokens) AS high)")
    doc_signatures = scratch.keep(
        doc_signatures.withColumn("digest", F.when(F.size("tokens") > 0, digest))
    )
    representatives = first_per_key(
        doc_signatures.filter("digest IS NOT NULL"), ["digest"], DOC_KEY_COLUMNS
    )
    distinct_sets = scratch.keep(
        representatives.withColumn("node", F.monotonically_increasing_id())
    )
    return doc_signatures.select(*DOC_KEY_COLUMNS, "size", "digest"), distinct_sets


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text bounds."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad short, non-empty texts to the length of one shingle.
    padded_bounds = lengths_to_bounds(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    hashes[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes()
    shingles = mix64(sliding_reduce(hashes, width)[window_starts(padded_bounds, width)])
    bounds = lengths_to_bounds(np.maximum(np.diff(padded_bounds) - width + 1, 0))
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = flag_run_starts(shingles, segment_ids(bounds))
    return shingles[is_first], lengths_to_bounds(is_first)[bounds]


def _compute_document_signatures(
    docs: pa.RecordBatch, census: GlobalKeyCounts, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return each document's set size and signatures, plus its shingles if it has any signature."""
    shingles, bounds = _build_shingle_sets(docs["text"], similarity.words)
    counts = census.counts(shingles)
    signatures = compute_prefix_signatures(
        shingles, bounds, counts, similarity.percent, similarity.class_starts
    )
    signature_bounds = np.searchsorted(signatures.sets, np.arange(len(bounds)))
    token_counts = np.diff(bounds) * (np.diff(signature_bounds) > 0)
    signature_structs = to_struct_array(
        signature=signatures.values.view(np.int64),
        reach=signatures.reaches.astype(np.int32),
        indexed=signatures.indexed,
    )
    return pa.record_batch(
        {
            "doc": docs["doc"],
            "variant": docs["variant"],
            "size": np.diff(bounds).astype(np.int32),
            "shared": segment_sums(counts > 1, bounds).astype(np.int32),
            "tokens": to_list_array(
                lengths_to_bounds(token_counts),
                shingles[concat_ranges(bounds[:-1], token_counts)].view(np.int64),
            ),
            "signatures": to_list_array(signature_bounds, signature_structs),
        }
    )
