"""Test graph operators against brute force, using low limits to force many tasks and iterations."""

import random

import pytest

from mimicwatch.operators import graph
from mimicwatch.sources.scratch import ScratchSpace
from tests.support import brute_force
from tests.support.session import settings


def generate_mixed_edges(chain_length):
    """Generate a shuffled chain, a hub, a cycle, a self-loop, random edges and some duplicates."""
    rng = random.Random(11)
    chain = [f"chain{n}" for n in rng.sample(range(chain_length), chain_length)]
    edges = [
        *zip(chain, chain[1:]),
        *[("zhub", f"spoke{n}") for n in range(40)],
        *[("😀", "￮"), ("￮", "é"), ("é", "😀"), ("loop", "loop")],
        *[(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(50)],
    ]
    return edges + edges[::7], chain


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def count_shuffled_rows(plan):
    """Return the total shuffle records written by the exchanges of an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.longMetric("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    children = plan.children()
    return records_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize("edges_per_task", [graph.EDGES_PER_TASK, 60])
def test_connected_components(spark, edges_per_task, adaptive):
    edges, _ = generate_mixed_edges(300)
    with settings(spark, adaptive_enabled=adaptive):
        actual = graph.connected_components(
            make_edges_df(spark, edges), edges_per_task
        ).collect()
    connected_nodes = {node for edge in edges for node in edge if edge[0] != edge[1]}
    assert sorted(map(tuple, actual)) == sorted(
        brute_force.components(connected_nodes, edges).items()
    )


@pytest.mark.parametrize(
    "edges_per_task, steps_by_joins, chain_length",
    [(graph.EDGES_PER_TASK, 3, 25_000), (10, 16, 12), (10, 3, 17)],
    ids=["in tasks", "by joins", "alternating"],
)
def test_nearest_seeds(
    spark, monkeypatch, edges_per_task, steps_by_joins, chain_length
):
    monkeypatch.setattr(graph, "STEPS_BY_JOINS", steps_by_joins)
    edges, chain = generate_mixed_edges(chain_length)
    edges += [("tie b", "middle"), ("tie a", "middle"), ("middle", "zhub")]
    seeds = [chain[0], "tie a", "tie b", "alone", "é", "n1", "n2", "n3"]
    seeds_df = spark.createDataFrame(zip(seeds, seeds), "node string, seed string")
    actual = graph.nearest_seeds(
        make_edges_df(spark, edges), seeds_df, edges_per_task
    ).collect()
    expected = brute_force.nearest_seeds(edges, seeds)
    assert sorted((node, (steps, seed)) for node, steps, seed in actual) == sorted(
        expected.items()
    )


def test_bfs_step_avoids_shuffling_non_frontier_edges_and_full_visited_set(
    spark, monkeypatch
):
    original_keep = ScratchSpace.keep
    shuffle_counts = []

    def keep_with_metrics(scratch, df):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", keep_with_metrics)
    edges = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        *[(f"x{n}", f"y{n}") for n in range(2_000)],
    ]
    seeds = ["a", *[f"alone{n}" for n in range(2_000)]]
    seeds_df = spark.createDataFrame(zip(seeds, seeds), "node string, seed string")
    with settings(spark, autoBroadcastJoinThreshold=-1):
        actual = graph.nearest_seeds(
            make_edges_df(spark, edges), seeds_df, 100
        ).collect()
    expected = brute_force.nearest_seeds(edges, seeds)
    assert sorted((node, (steps, seed)) for node, steps, seed in actual) == sorted(
        expected.items()
    )
    # Each node is shuffled twice (as a row and as a hash), only in the step that expands it.
    assert 0 < sum(shuffle_counts) < 2 * len(expected) + 100


def test_nearest_seeds_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(graph, "_SIEVE_SLOTS", 1)
    edges_df = make_edges_df(spark, [("a", "b"), ("b", "a"), ("x", "y")])
    seeds_df = spark.createDataFrame([("a", "a")], "node string, seed string")
    actual = graph.nearest_seeds(edges_df, seeds_df, 1).collect()
    assert sorted(map(tuple, actual)) == [("a", 0, "a"), ("b", 1, "a")]


def test_transitive_closure(spark):
    edges, _ = generate_mixed_edges(21)
    expected = [
        (src, dst, steps)
        for src in {edge[0] for edge in edges}
        for dst, (steps, _) in brute_force.nearest_seeds(edges, [src]).items()
        if steps
    ]
    assert sorted(
        map(tuple, graph.transitive_closure(make_edges_df(spark, edges)).collect())
    ) == sorted(expected)


def test_shared_key_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(1000).selectExpr("string(id) AS node", "'same' AS key")
    assert graph.edges_by_shared_key(members_df, "node", "key").count() == 999
