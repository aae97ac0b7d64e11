"""Merkle tree hashes (RFC 6962) for verifying an entry archive against CT log proofs."""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mimicwatch.functions.binary import from_base64
from mimicwatch.functions.columns import once
from mimicwatch.sources.scratch import ScratchSpace

LEVELS_PER_PASS = 10
_LEAF, _NODE = b"\0", b"\1"
_SUBTREE_FIELDS = {
    "start_index": pa.int64(),
    "entries": pa.int64(),
    "hash": pa.binary(),
}
_SUBTREE_LIST_TYPE = pa.list_(pa.struct(_SUBTREE_FIELDS))


def log_tree_hashes(
    entries: DataFrame, levels_per_pass: int = LEVELS_PER_PASS
) -> DataFrame:
    """Return each log's maximal complete subtrees: ``start_index``, ``entries`` and ``tree_hash``.

    A subtree's size is a power of two, and its start index is a multiple of that size. Every entry
    with a decodable leaf belongs to exactly one row, and no row spans a missing or undecodable one.

    Each pass builds ``levels_per_pass`` levels within aligned groups, and only complete groups go
    on to the next pass. By default, a billion entries take three passes over small groups.
    """
    leaf_hash = F.unhex(
        F.sha2(F.concat(F.lit(_LEAF), from_base64(F.col("leaf_input"))), 256)
    )
    leaves_df = entries.select(
        "log_url", "entry_index", F.lit(1).cast("long"), once(leaf_hash)
    )
    nodes_df = leaves_df.toDF("log_url", *_SUBTREE_FIELDS).where("hash IS NOT NULL")

    scratch = ScratchSpace(entries.sparkSession, "trees")
    finished_dfs = []
    level = 0
    merge_siblings_udf = F.arrow_udf(
        _merge_sibling_subtrees, from_arrow_type(_SUBTREE_LIST_TYPE)
    )
    while True:
        level += levels_per_pass
        grouped = nodes_df.groupBy("log_url", F.shiftright("start_index", level))
        sorted_nodes = F.sort_array(F.collect_set(F.struct(*_SUBTREE_FIELDS)))
        node_lists_df = grouped.agg(sorted_nodes.alias("blocks"))
        merged_df = node_lists_df.withColumn(
            "blocks", once(merge_siblings_udf("blocks"))
        )
        subtrees_df = merged_df.select("log_url", F.inline("blocks"))
        is_complete = F.col("entries") == 1 << level
        nodes_df, complete_count = scratch.keep_counting(subtrees_df, is_complete)
        finished_dfs.append(nodes_df.where(~is_complete))
        nodes_df = nodes_df.where(is_complete)
        if not complete_count:
            trees_df = reduce(DataFrame.union, finished_dfs)
            return trees_df.withColumn("tree_hash", F.lower(F.hex("hash"))).drop("hash")


def _merge_sibling_subtrees(groups: pa.Array) -> pa.Array:
    def merge_group(nodes: pa.ListScalar) -> list[tuple]:
        stack = []
        for start, size, digest in zip(
            *(field.to_pylist() for field in nodes.values.flatten())
        ):
            while stack and start // size % 2 and stack[-1][:2] == (start - size, size):
                digest = sha256(_NODE + stack.pop()[2] + digest).digest()
                start, size = start - size, 2 * size
            stack.append((start, size, digest))
        return stack

    return pa.array(map(merge_group, groups), _SUBTREE_LIST_TYPE)
