"""Set similarity join: find verified links and connected components from prefix signatures.

The input table has a numeric id ``node``, the ``tokens`` and their count ``size``, the number of
tokens ``shared`` with any other document, and the ``signatures`` from ``prefixes``. An index entry
is one (set, signature) pair. Signatures can be heavily skewed, with a third of all entries under a
single one, so entries are never self-joined:

- They are verified against a pivot, at a cost linear in their number. This connects large groups
  of near-duplicates, and pairs within a component need no further verification.
- They are aggregated by shape, the few statistics that bound an overlap. Shapes are joined, and
  only the shape pairs that could meet the threshold are expanded into pairs of sets.

Both steps are exact: a pair is pruned only if it cannot be a link or is already connected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.graph import connected_components
from mimicwatch.operators.keys import semi_join, first_per_key, lookup_join
from mimicwatch.sources.scratch import ScratchSpace

# Expanding this many entry pairs takes about as long as launching the jobs for another round.
PAIRS_PER_ROUND = 100_000


def find_all_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return every ``node`` and ``other_node`` whose ``jaccard`` similarity meets ``percent``."""
    entries = _with_shape(_build_index_entries(sets), F.lit(None).cast("int"))
    overlaps = _measured(
        _expand_to_node_pairs(_find_candidate_shape_pairs(entries, percent), entries),
        sets,
    )
    links = overlaps.filter(_meets_jaccard_threshold("overlap", "sizes", percent))
    return links.selectExpr(
        "node", "other_node", "overlap / (sizes - overlap) AS jaccard"
    )


def find_linked_components(
    sets: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, as if computed from ``find_all_links``.

    Runs rounds with new pivots until it is cheaper to verify the remaining candidate pairs. The
    budget for that verification doubles each round, so there are few rounds for any input.
    """
    entries = _build_index_entries(sets)
    overlap_dfs = []
    budget_factor = 1

    def compute_components() -> DataFrame:
        links = reduce(DataFrame.union, overlap_dfs).filter(
            _meets_jaccard_threshold("overlap", "sizes", percent)
        )
        return connected_components(
            links.selectExpr("node AS src", "other_node AS dst")
        )

    while True:
        pivot_pairs = scratch.keep(_with_pivots(entries))
        candidates = pivot_pairs.filter(
            _meets_jaccard_threshold(
                "least(reach, other_reach)", "size + other_size", percent
            )
        )
        overlap_dfs.append(scratch.keep(_measured(candidates, sets)))
        components = compute_components()

        unresolved = _filter_multi_component_entries(
            with_component(pivot_pairs.drop("component"), components)
        )
        unresolved = unresolved.join(overlap_dfs[-1], ["node", "other_node"], "left")
        shaped_entries = _with_shape(unresolved, F.col("overlap")).select(
            *_build_index_entries(sets).columns, "shape"
        )
        entries, n_entries = scratch.keep_counting(shaped_entries)
        shape_pairs = scratch.keep(_find_candidate_shape_pairs(entries, percent))
        n_pairs = shape_pairs.agg(F.sum("pairs")).first()[0]
        if not n_pairs:
            return components
        budget_factor *= 2
        if n_pairs <= budget_factor * max(n_entries, PAIRS_PER_ROUND):
            overlap_dfs.append(
                _measured(_expand_to_node_pairs(shape_pairs, entries), sets)
            )
            return compute_components()
        candidate_shapes = shape_pairs.select(
            F.explode(F.array("shape", "other_shape")).alias("shape")
        )
        entries = semi_join(entries, candidate_shapes.distinct(), ["shape"])


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if unlinked."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _build_index_entries(sets: DataFrame) -> DataFrame:
    """Build the initial index entries, with each node in its own component.

    ``is_stray`` marks entries outside their signature's largest component, and starts as true.
    """
    return sets.selectExpr(
        "node",
        "size",
        "shared",
        "inline(signatures)",
        "node AS component",
        "true AS is_stray",
    )


def _with_pivots(entries: DataFrame) -> DataFrame:
    """Join each entry to its signature's pivot (``other_*``) and drop the pivot's own entry.

    The pivot is the most representative indexed entry: ``is_stray`` entries rank first, then those
    with the fewest unshared tokens. A signature with no indexed entry has no pivot and yields no link.
    """
    order = [F.desc("is_stray"), F.col("size") - F.col("shared"), "node"]
    pivots = first_per_key(entries.filter("indexed"), ["signature"], order)
    pivots = _add_other_prefix(pivots.select("signature", "node", "size", "reach"))
    return lookup_join(entries, pivots, ["signature"]).filter("node != other_node")


def _filter_multi_component_entries(entries: DataFrame) -> DataFrame:
    """Keep entries of signatures that span several components; set ``is_stray`` outside the largest."""
    component_sizes = entries.groupBy("signature", "component").count()
    signature_stats = component_sizes.groupBy("signature").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    multi_component_entries = lookup_join(
        entries, signature_stats.filter("components > 1"), ["signature"]
    )
    return multi_component_entries.withColumn(
        "is_stray", F.col("component") != F.col("largest")
    )


def _with_shape(entries: DataFrame, pivot_overlap: Column) -> DataFrame:
    """Add the ``shape`` struct, using the overlap with the pivot where it has been computed.

    ``inside`` and ``outside`` are upper bounds on the number of tokens that a set can share inside
    and outside the pivot's token set.
    """
    inside = F.coalesce(pivot_overlap, "shared").alias("inside")
    outside = (F.col("shared") - F.zeroifnull(pivot_overlap)).alias("outside")
    shape = F.struct(
        "signature", "indexed", "is_stray", "size", "reach", inside, outside
    )
    return entries.withColumn("shape", shape)


def _find_candidate_shape_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return each ``shape`` and ``other_shape`` that could link two components.

    ``other_shape`` always has ``is_stray`` set. ``pairs`` is the product of their entry counts.
    """
    shapes = entries.groupBy("signature", "shape").agg(
        F.count("*").alias("count"),
        F.min("component").alias("min"),
        F.max("component").alias("max"),
    )
    shape_pairs = shapes.join(
        _add_other_prefix(shapes.filter("shape.is_stray")), "signature"
    )
    max_overlap = """least(
        shape.reach,
        other_shape.reach,
        least(shape.inside, other_shape.inside) + least(shape.outside, other_shape.outside)
    )"""
    return (
        shape_pairs.filter("NOT shape.is_stray OR min < other_max")
        .filter("shape.indexed OR other_shape.indexed")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, "shape.size + other_shape.size", percent
            )
        )
        .selectExpr("shape", "other_shape", "double(count) * other_count AS pairs")
    )


def _expand_to_node_pairs(shape_pairs: DataFrame, entries: DataFrame) -> DataFrame:
    members = entries.select("shape", "component", "node")
    pairs = shape_pairs.join(members, "shape").join(
        _add_other_prefix(members), "other_shape"
    )
    return pairs.filter("NOT shape.is_stray OR component < other_component").selectExpr(
        "least(node, other_node) AS node", "greatest(node, other_node) AS other_node"
    )


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the ``overlap`` and summed ``sizes`` of each distinct ``node`` and ``other_node``."""
    tokens = sets.select("node", "tokens")
    pairs_with_tokens = (
        pairs.select("node", "other_node").distinct().join(tokens, "node")
    )
    return pairs_with_tokens.join(_add_other_prefix(tokens), "other_node").selectExpr(
        "node",
        "other_node",
        "size(array_intersect(tokens, other_tokens)) AS overlap",
        "size(tokens) + size(other_tokens) AS sizes",
    )


def _meets_jaccard_threshold(overlap: str, size_sum: str, percent: int) -> Column:
    """Check that an overlap is at least ``percent`` of two sets' union, given their summed sizes."""
    return F.expr(
        f"{100 + percent} * bigint({overlap}) >= {percent} * bigint({size_sum})"
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "signature" else f"other_{name}" for name in df.columns)
    )
