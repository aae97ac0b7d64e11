"""Graph operators over edge tables with the columns ``src`` and ``dst``.

No operator limits path length. Each iteration is written to the shared checkpoint directory, so
query plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.keys import lookup_join
from mimicwatch.sources.scratch import ScratchSpace

# Maximum number of edges a task may hold in memory.
EDGES_PER_TASK = 500_000
# Number of join-based BFS levels to run before looking for components that fit in one task.
STEPS_BY_JOINS = 16
# Maximum hash buckets broadcast per BFS level, to filter out the rest of the graph before shuffles.
_SIEVE_SLOTS = 1 << 20


def edges_by_shared_key(members: DataFrame, node: str, key: str) -> DataFrame:
    """Connect nodes that share a key by linking each to the smallest, avoiding all-pairs edges."""
    node_ranges = members.groupBy(key).agg(
        F.min(node).alias("dst"), F.max(node).alias("last")
    )
    joined = lookup_join(members, node_ranges.filter("dst != last"), [key])
    return joined.select(F.col(node).alias("src"), "dst").filter("src != dst")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the smallest node in its component.

    Two steps alternate until every component is a star around its smallest node, which takes a
    logarithmic number of iterations (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). Pointer jumping redirects each edge to its target's smallest neighbour. Local
    contraction collapses the edges within each partition, which include all edges from one node.
    """
    scratch = ScratchSpace(edges.sparkSession, "components")
    checkpointed_edges, size = scratch.keep_counting(edges.select("src", "dst"))
    return _compute_components(checkpointed_edges, size, scratch, edges_per_task)


def nearest_seeds(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``steps`` for each reachable ``node``.

    Edges are directed. ``seeds`` assigns each ``seed`` to a ``node``, at most one per node. Ties
    go to the smallest seed.

    Join-based BFS scales to any graph, but needs one iteration per level. In-memory BFS handles any
    depth in one pass, but the component must fit in a task. So the two alternate: joins advance
    several levels, then the rest is split into components, and those that fit are searched locally.
    """
    scratch = ScratchSpace(edges.sparkSession, "search")
    graph, size = scratch.keep_counting(_union_edges_and_seeds(edges, seeds))
    results, depth_offset = [], 0

    def append_result(reached: DataFrame) -> None:
        results.append(reached.withColumn("steps", F.col("steps") + depth_offset))

    while True:
        if size > edges_per_task:
            reached, graph, size = _search_by_joins(graph, scratch)
            append_result(reached)
            depth_offset += STEPS_BY_JOINS
            if not size:
                break
        reached, graph, size = _search_small_components(
            graph, size, scratch, edges_per_task
        )
        append_result(reached)
        if not size:
            break
    return reduce(DataFrame.union, results)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of different nodes with a path from ``src`` to ``dst``, and its fewest ``steps``.

    Each iteration doubles the maximum path length. Only paths of exactly the current maximum length
    are extended, so a pair is not derived again through every intermediate node.
    """
    scratch = ScratchSpace(edges.sparkSession, "closure")
    paths = edges.filter("src != dst").selectExpr("src", "dst", "1 AS steps").distinct()
    max_length = 1
    while True:
        prefixes = paths.filter(F.col("steps") == max_length).selectExpr(
            "src", "dst AS via"
        )
        suffixes = paths.selectExpr(
            "src AS via", "dst", f"steps + {max_length} AS steps"
        )
        extended = (
            prefixes.join(suffixes, "via").filter("src != dst").select(paths.columns)
        )
        shortest = (
            paths.union(extended)
            .groupBy("src", "dst")
            .agg(F.min("steps").alias("steps"))
        )
        max_length *= 2
        paths, frontier_size = scratch.keep_counting(
            shortest, F.col("steps") == max_length
        )
        if not frontier_size:
            return paths


def _compute_components(
    edges: DataFrame, size: int, scratch: ScratchSpace, edges_per_task: int
) -> DataFrame:
    # The first iteration partitions round-robin. It leaves even a high-degree node with at most one
    # outgoing edge per partition, so later iterations can safely partition by source node.
    partition_keys = []
    while True:
        num_partitions = size // edges_per_task + 1
        contracted = edges.repartition(num_partitions, *partition_keys).mapInArrow(
            _contract_partition, edges.schema
        )
        edges, size = scratch.keep_counting(contracted)
        if _is_star_forest(edges):
            roots = edges.select("dst", "dst").distinct()
            return edges.union(roots).toDF("node", "component")
        min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "next")
        joined = lookup_join(edges, min_neighbours, ["dst"], "left")
        edges = joined.select("src", F.coalesce("next", "dst").alias("dst"))
        partition_keys = ["src"]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has either one outgoing edge and no others, or only incoming edges."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, outgoing)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(outgoing) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the smallest in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("src", "dst")
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
    )


def _union_edges_and_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Combine edges and seeds into one table, encoding each seed as an edge with a null source."""
    seed_edges = seeds.selectExpr("string(NULL) AS src", "node AS dst", "seed")
    return seed_edges.union(edges.selectExpr("src", "dst", "NULL"))


def _select_edges(graph: DataFrame) -> DataFrame:
    return graph.filter("src IS NOT NULL").select("src", "dst")


def _search_small_components(
    graph: DataFrame, size: int, scratch: ScratchSpace, edges_per_task: int
) -> tuple[DataFrame, DataFrame, int]:
    """Search components that fit in a task; return reached nodes, remaining graph and its size."""
    components = _compute_components(
        _select_edges(graph), size, scratch, edges_per_task
    )
    labelled = lookup_join(graph, components.toDF("dst", "component"), ["dst"], "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "dst"))
    component_stats = labelled.groupBy("component").agg(
        F.expr("count(*) AS size"), F.expr("count(seed) AS seeds")
    )
    is_large = F.col("size") > edges_per_task
    seeded = lookup_join(labelled, component_stats.filter("seeds > 0"), ["component"])
    seeded, remaining_size = scratch.keep_counting(seeded, is_large)

    small_components = seeded.filter(~is_large).select("component", *graph.columns)
    partitioned = small_components.repartition("component").sortWithinPartitions(
        "component"
    )
    reached = partitioned.mapInArrow(
        _search_partition, "node string, steps int, seed string"
    )
    return reached, seeded.filter(is_large).select(graph.columns), remaining_size


def _search_by_joins(
    graph: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, int]:
    """Return the nodes at depths below ``STEPS_BY_JOINS``, the remaining graph and its size."""
    edges = _select_edges(graph)
    seed_nodes = graph.filter("src IS NULL").selectExpr(
        "dst AS node", "0 AS steps", "seed"
    )
    frontiers = [scratch.keep(seed_nodes)]
    for depth in range(1, STEPS_BY_JOINS + 1):
        reached = reduce(DataFrame.union, frontiers)
        out_edges = _prefilter_by_node_hash(edges, "src", frontiers[-1])
        by_dst = frontiers[-1].join(out_edges, F.expr("node = src")).groupBy("dst")
        candidates = scratch.keep(
            by_dst.agg(F.lit(depth), F.min("seed")).toDF(*reached.columns)
        )
        visited = _prefilter_by_node_hash(reached, "node", candidates)
        frontier, size = scratch.keep_counting(
            candidates.join(visited, "node", "left_anti")
        )
        if not size:
            return reached, graph.limit(0), 0
        frontiers.append(frontier)
    edges_to_unvisited = edges.join(reached, F.expr("dst = node"), "left_anti")
    remaining_edges = edges_to_unvisited.join(
        reached, F.expr("src = node"), "left_anti"
    )
    return reached, *scratch.keep_counting(
        _union_edges_and_seeds(remaining_edges, frontiers[-1])
    )


def _prefilter_by_node_hash(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` may be a ``node`` in ``nodes``, using a map-side hash filter."""
    row_bucket, node_bucket = (
        F.pmod(F.xxhash64(name), F.lit(_SIEVE_SLOTS)) for name in (column, "node")
    )
    buckets = nodes.select(node_bucket.alias("_slot")).distinct()
    return df.join(F.broadcast(buckets), row_bucket == F.col("_slot"), "left_semi")


def _search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run BFS on edges sorted by component, buffering only the last, possibly incomplete one."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_component_start = (
            buffered["component"].index(buffered["component"][-1]).as_py()
        )
        yield _breadth_first_search(buffered.slice(0, last_component_start))
        buffered = buffered.slice(last_component_start)
    if buffered is not None:
        yield _breadth_first_search(buffered)


def _breadth_first_search(edges: pa.RecordBatch) -> pa.RecordBatch:
    adjacency, seed_nodes = defaultdict(list), []
    for src, dst, seed in zip(
        *(edges[column].to_pylist() for column in ("src", "dst", "seed"))
    ):
        if src is None:
            seed_nodes.append((seed, dst))
        else:
            adjacency[src].append(dst)
    # Sorting the seeds keeps every level sorted, so a node's first visit has the smallest seed.
    queue = [(node, 0, seed) for seed, node in sorted(seed_nodes)]
    visited = {node for _, node in seed_nodes}
    for node, depth, seed in queue:
        for neighbour in adjacency[node]:
            if neighbour not in visited:
                visited.add(neighbour)
                queue.append((neighbour, depth + 1, seed))
    result_type = pa.struct(
        {"node": pa.string(), "steps": pa.int32(), "seed": pa.string()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(queue, result_type))
