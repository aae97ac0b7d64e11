"""Shard a table along a Hilbert curve, so that readers can skip files by any of several columns.

Each dimension is quantised at its exact quantiles, the cells are numbered along the curve, and the
rows are split into contiguous ranges of that order. The curve preserves locality in every
dimension, so each range has a small bounding box. Only DataFrame functions are used, and no step
sorts the data in a single task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mimicwatch.sources.scratch import ScratchSpace


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    size: Column | str | None = None,
    tie_break: Column | str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``curve`` index, ``shard`` and ``slot``.

    Shards are contiguous ranges of the rows ordered by curve index, then ``tie_break``, then row
    hash, so a cell with many rows can span several shards. ``slot`` is the row's zero-based
    position within its shard, with no gaps.

    Shard row counts differ by at most one. If a per-row ``size`` is given (null or below 1 counts
    as 1), each shard's total size is instead within one row's size of the mean.

    A dimension may have any orderable atomic type, and nulls sort first. Duplicate rows each get
    their own slot. Empty input returns no rows. Input columns stay nested in ``row``, so their
    names never collide with the added columns.
    """
    if shards < 1 or not 1 <= bits <= 12 or not 1 <= len(dimensions) * bits <= 62:
        raise ValueError(
            "need a shard, a dimension, 1 to 12 bits each and at most 62 in all"
        )
    dim_cols = [f"dimension_{i}" for i in range(len(dimensions))]
    weight = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    points = df.select(F.struct("*"), weight.cast("long"), tie_break, *dimensions)
    points = points.toDF("row", "weight", "tie_break", *dim_cols)

    quantiles = _compute_quantile_boundaries(points, dim_cols, 1 << bits)
    cells = points.withColumns(
        {
            name: _find_quantile_cell(F.col(name), quantiles[name], bits)
            for name in dim_cols
        }
    )
    indexed = with_hilbert_index(cells, dim_cols, bits)
    indexed = indexed.withColumn("row_hash", F.xxhash64(F.col("row").cast("string")))
    sort_cols = ["curve", "tie_break", "row_hash"]
    ranked = _with_running_totals(
        indexed, sort_cols, ScratchSpace(df.sparkSession, "shards")
    )

    shard_id = F.expr(f"CAST(weight_before AS DECIMAL(20)) * {shards} DIV total_weight")
    sharded = ranked.withColumn("shard", shard_id.cast("int"))
    if size is None:
        sharded = sharded.withColumn(
            "first", F.expr(f"(shard * total_weight + {shards - 1}) DIV {shards}")
        )
    else:
        shard_offsets = sharded.groupBy("shard").agg(
            F.min("rows_before").alias("first")
        )
        sharded = sharded.join(F.broadcast(shard_offsets), "shard")
    return sharded.selectExpr("row", "curve", "shard", "rows_before - first AS slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the output of ``assign_hilbert_shards`` to a new Parquet directory.

    Each file holds a contiguous range of the curve. The output is partitioned by ``hilbert_shard``,
    which replaces any input column of that name.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    columns = [
        name for name in sharded.schema["row"].dataType.names if name != "hilbert_shard"
    ]
    flattened = ordered.select(
        *(F.col("row")[name].alias(name) for name in columns),
        F.col("shard").alias("hilbert_shard"),
    )
    flattened.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "hilbert_shard"
    ).parquet(path)


def compute_file_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``min`` and ``max`` per ``file`` of a stored table, for file pruning."""
    min_max_exprs = (
        F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c) for c in columns
    )
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*min_max_exprs)


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinate columns, of ``bits`` bits each, with their Hilbert index ``curve``.

    Applies the transform from Skilling, "Programming the Hilbert curve" (2004), to the interleaved
    bits. Starting from the most significant, each bit either inverts the lower bits of the first
    axis or swaps them with those of its own axis. This yields the Gray code of the index.
    """

    def get_bit_position(axis: int, bit: int) -> int:
        return (bit + 1) * len(axes) - 1 - axis

    interleaved = " | ".join(
        f"shiftleft(bigint(getbit(`{name}`, {bit})), {get_bit_position(axis, bit)})"
        for axis, name in enumerate(axes)
        for bit in range(bits)
    )
    steps = json.dumps(
        [
            {
                "axis": axis,
                "bit": get_bit_position(axis, bit),
                "finer": sum(1 << get_bit_position(0, n) for n in range(bit)),
            }
            for bit in reversed(range(1, bits))
            for axis in range(len(axes))
        ]
    )
    swap_mask = "((code ^ shiftleft(code, step.axis)) & step.finer)"
    gray_code = f"""aggregate(
        from_json('{steps}', 'array<struct<axis: int, bit: int, finer: bigint>>'),
        {interleaved},
        (code, step) -> code ^ if(
            getbit(code, step.bit) = 1, step.finer, {swap_mask} | shiftright({swap_mask}, step.axis)
        )
    )"""
    hilbert_index = f"aggregate(array(1, 2, 4, 8, 16, 32), {gray_code}, (n, k) -> n ^ shiftright(n, k))"
    return cells.withColumn("curve", F.expr(hilbert_index)).drop(*axes)


def _with_running_totals(
    df: DataFrame, sort_cols: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``rows_before``, ``weight_before`` and ``total_weight`` over a global sort order.

    The rows are range-partitioned and materialised so that the partitions cannot change on a retry.
    Each partition then computes its own running totals, offset by the totals of the preceding
    partitions. The offset table has only one row per partition.
    """
    partitioned = df.repartitionByRange(*sort_cols).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = scratch.keep(partitioned)
    partition_totals = partitioned.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("weight")
    )
    offset_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    offsets = partition_totals.select(
        "part",
        (F.sum("rows").over(offset_window) - F.col("rows")).alias("rows_before"),
        (F.sum("weight").over(offset_window) - F.col("weight")).alias("weight_before"),
        F.sum("weight").over(Window.partitionBy()).alias("total_weight"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.repartitionById(n_partitions, "part")
        .join(F.broadcast(offsets), "part")
        .withColumns(
            {
                "rows_before": F.col("rows_before")
                + F.count("*").over(running_window)
                - 1,
                "weight_before": F.col("weight_before")
                + F.sum("weight").over(running_window)
                - F.col("weight"),
            }
        )
    )


def _compute_quantile_boundaries(
    points: DataFrame, dim_cols: Sequence[str], n_cells: int
) -> dict[str, Column]:
    """Return a constant array per dimension of each non-empty ``cell`` and its minimum, ``least``.

    A value's cell is determined by the fraction of rows below its midpoint rank. All dimensions are
    counted and ranked together, and at most ``n_cells`` values per dimension are collected.
    """
    by_axis = points.groupingSets([[name] for name in dim_cols], *dim_cols)
    value_counts = by_axis.agg(
        F.grouping_id().alias("axis"), F.count("*").alias("weight")
    )
    with ScratchSpace(points.sparkSession, "quantiles") as scratch:
        ranked = _with_running_totals(value_counts, ["axis", *dim_cols], scratch)
        rows_per_axis = f"(total_weight DIV {len(dim_cols)})"
        cell = F.expr(
            f"(weight_before % {rows_per_axis} + weight DIV 2) * {n_cells} DIV {rows_per_axis}"
        )
        cell_minimums = ranked.groupBy(cell.alias("cell")).agg(
            *(F.min(c).alias(c) for c in dim_cols)
        )
        boundary_exprs = (
            f"if({c} IS NULL, NULL, struct(cell, {c} AS least))" for c in dim_cols
        )
        boundaries = cell_minimums.select(
            *(F.sort_array(F.collect_list(F.expr(expr))) for expr in boundary_exprs)
        )
        json_row = boundaries.toDF(*dim_cols).select(*map(F.to_json, dim_cols)).first()
    return {
        name: F.from_json(F.lit(json_str), field.dataType)
        for name, json_str, field in zip(dim_cols, json_row, boundaries.schema)
    }


def _find_quantile_cell(value: Column, quantiles: Column, bits: int) -> Column:
    """Binary search for the last cell whose minimum is at most ``value``. Null maps to cell 0."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(quantiles, index + step)["least"] <= value
        return F.when(can_advance, index + step).otherwise(index)

    last_index = F.aggregate(
        F.lit([1 << bit for bit in range(bits, -1, -1)]), F.lit(-1), advance
    )
    return F.zeroifnull(F.get(quantiles, last_index)["cell"])
