"""Count hashed keys across a corpus and make the global counts available to each document.

A corpus has roughly one key per word, too many to shuffle as rows, so documents are grouped into
blocks of a few megabytes. Each block pre-aggregates its keys and emits one packed array per hash
bucket. Each bucket sums the counts and returns only the keys that occur more than once. A key found
in every document thus costs one entry per block, and no group grows with corpus size or skew.

Within a bucket, keys are truncated to 32 bits. The rare keys that collide share a count, so counts
are never underestimated and equal keys always get the same count. Callers rely on nothing more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from mimicwatch.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    to_list_array,
    segment_ids,
    run_bounds,
)
from mimicwatch.llm.identity import DOC_KEY_COLUMNS, select_with_doc_key
from mimicwatch.llm.texts import chunks

BLOCK_BYTES = 1 << 22
KEYS_PER_BUCKET = 1 << 20
_PACKED_SCHEMA = (
    "bucket int, block int, keys array<int>, counts array<int>, tags array<long>"
)


class KeyOccurrences(NamedTuple):
    """Occurrences of 64-bit keys, each with a weight and an optional tag."""

    keys: np.ndarray
    weights: np.ndarray
    tags: np.ndarray | None = None


class GlobalKeyCounts:
    """Lookup table of corpus-wide counts and minimum tags for the keys in one block."""

    def __init__(self, packed_counts: pa.Table, num_buckets: int):
        packed_counts = packed_counts.sort_by("bucket")
        self._buckets = num_buckets
        self._shared = _unpack(packed_counts)[0]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the total weight of each key."""
        return np.append(self._shared.weights, 1)[self._find(keys)]

    def least_tags(self, keys: np.ndarray) -> np.ndarray:
        """Return the minimum tag of each key. Only valid for keys with a count above one."""
        return np.append(self._shared.tags, 0)[self._find(keys)]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        bucketed_keys = _to_bucketed_keys(keys, self._buckets)
        indices = np.searchsorted(self._shared.keys, bucketed_keys)
        return np.where(
            np.append(self._shared.keys, -1)[indices] == bucketed_keys, indices, -1
        )


def map_with_global_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    bytes_per_key: float,
    map_fn: Callable[[pa.RecordBatch, GlobalKeyCounts], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count keys from ``extract_keys`` globally, then apply ``map_fn`` to the documents and counts.

    Both functions receive chunks of distinct documents with the columns ``doc``, ``variant`` and
    ``text``. ``map_fn`` receives the counts as the keyword argument ``census``. ``bytes_per_key``
    is an estimate used to size the buckets. The texts are shuffled once.
    """
    texts, total_bytes = _prepare_texts(docs)
    num_partitions = _get_shuffle_partitions(docs)
    num_blocks = num_partitions * (total_bytes // BLOCK_BYTES // num_partitions + 1)
    num_buckets = num_partitions * (
        int(total_bytes / bytes_per_key) // KEYS_PER_BUCKET // num_partitions + 1
    )

    block_id = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(num_blocks)).cast("int")
    by_block = _repartition_and_group(texts.withColumn("block", block_id), "block")

    def count_block_keys(block: pa.Table) -> pa.Table:
        occurrences = [extract_keys(chunk) for chunk in _distinct_chunks(block)]
        columns = [
            None if parts[0] is None else np.concatenate(parts)
            for parts in zip(*occurrences)
        ]
        totals, _ = _aggregate_by_key(
            KeyOccurrences(_to_bucketed_keys(columns[0], num_buckets), *columns[1:])
        )
        bounds = run_bounds(flag_run_starts(totals.keys >> 32))
        bucket = (totals.keys[bounds[:-1]] >> 32).astype(np.int32)
        return _pack(
            bucket, np.full_like(bucket, block["block"][0].as_py()), totals, bounds
        )

    def map_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        map_chunk = partial(map_fn, census=GlobalKeyCounts(packed_counts, num_buckets))
        return pa.Table.from_batches(map(map_chunk, _distinct_chunks(block)))

    global_counts = _repartition_and_group(
        by_block.applyInArrow(count_block_keys, _PACKED_SCHEMA), "bucket"
    ).applyInArrow(_count_bucket_keys, _PACKED_SCHEMA)
    return by_block.cogroup(
        _repartition_and_group(global_counts, "block")
    ).applyInArrow(map_block, schema)


def repartition_by_modulo(df: DataFrame, partition_key: Column) -> DataFrame:
    """Repartition by an integer key so that consecutive values go to different partitions.

    With only a few values per partition, hash partitioning would cause skew and empty partitions.
    """
    return df.repartitionById(_get_shuffle_partitions(df), partition_key)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query run in this context as soon as it finishes.

    Otherwise the shuffled corpus would fill the executors' disks until the next garbage collection.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _prepare_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the keyed texts and their total bytes, deduplicating if repeats could skew a block."""
    texts = select_with_doc_key(docs).drop("doc_id")
    row_bytes = F.octet_length("text") + 16
    bytes_by_id = texts.groupBy("doc").agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = (
        n or 0 for n in bytes_by_id.selectExpr("sum(bytes)", "max(bytes - one)").first()
    )
    return (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        if max_duplicate_bytes > BLOCK_BYTES
        else texts
    ), total_bytes


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_and_group(df: DataFrame, key_column: str) -> GroupedData:
    return repartition_by_modulo(df, F.col(key_column)).groupBy(key_column)


def _count_bucket_keys(questions: pa.Table) -> pa.Table:
    partial_counts, bounds = _unpack(questions)
    totals, inverse = _aggregate_by_key(partial_counts)
    is_shared = totals.weights[inverse] > 1
    shared = KeyOccurrences(
        *(None if column is None else column[inverse[is_shared]] for column in totals)
    )
    return _pack(
        questions["bucket"],
        questions["block"],
        shared,
        lengths_to_bounds(is_shared)[bounds],
    )


def _distinct_chunks(block: pa.Table) -> list[pa.RecordBatch]:
    doc_ids, variants = (block[column].to_numpy() for column in DOC_KEY_COLUMNS)
    order = np.lexsort((variants, doc_ids))
    distinct = block.take(order[flag_run_starts(doc_ids[order], variants[order])])
    return [
        batch[chunk_slice]
        for batch in distinct.to_batches()
        for chunk_slice in chunks(batch["text"])
    ]


def _to_bucketed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Keep the low 32 bits of each key and replace the high 32 bits with its bucket id."""
    bucket = (keys >> np.uint64(32)) % np.uint64(num_buckets)
    return (bucket << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def _aggregate_by_key(occurrences: KeyOccurrences) -> tuple[KeyOccurrences, np.ndarray]:
    """Return sorted distinct keys with total weights and minimum tags, plus the inverse indices."""
    order = np.argsort(occurrences.keys)
    is_run_start = flag_run_starts(occurrences.keys[order])
    run_starts = np.flatnonzero(is_run_start)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    weights = np.add.reduceat(occurrences.weights[order], run_starts, dtype=np.int64)
    tags = (
        None
        if occurrences.tags is None
        else np.minimum.reduceat(occurrences.tags[order], run_starts)
    )
    return KeyOccurrences(occurrences.keys[order[run_starts]], weights, tags), inverse


def _pack(bucket, block, occurrences: KeyOccurrences, bounds: np.ndarray) -> pa.Table:
    """Pack occurrences into one row of arrays per non-empty (bucket, block) pair."""
    counts = np.minimum(occurrences.weights, np.iinfo(np.int32).max).astype(np.int32)
    empty_tags = to_list_array(np.zeros_like(bounds), np.zeros(0, np.int64))
    packed = pa.table(
        {
            "bucket": bucket,
            "block": block,
            "keys": to_list_array(bounds, occurrences.keys.astype(np.int32)),
            "counts": to_list_array(bounds, counts),
            "tags": (
                empty_tags
                if occurrences.tags is None
                else to_list_array(bounds, occurrences.tags)
            ),
        }
    )
    return packed.filter(np.diff(bounds) > 0)


def _unpack(packed: pa.Table) -> tuple[KeyOccurrences, np.ndarray]:
    keys, counts, tags = (
        packed[name].combine_chunks() for name in ("keys", "counts", "tags")
    )
    bounds = lengths_to_bounds(keys.value_lengths().to_numpy())
    keys, counts, tags = (
        column.flatten().to_numpy() for column in (keys, counts, tags)
    )
    keys = packed["bucket"].to_numpy().astype(np.int64)[
        segment_ids(bounds)
    ] << 32 | keys.view(np.uint32)
    return (
        KeyOccurrences(keys, counts, tags if len(tags) == len(keys) else None),
        bounds,
    )
