"""Skew-tolerant keyed operations, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a map task emits at most ``limit``
    rows per key, however many it holds.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` onto ``df`` using null-safe equality on the join keys.

    Use this where ``df`` may have a hot key. Adaptive query execution splits a skewed partition
    only if both sides come straight from a shuffle and no later step relies on its partitioning.
    An aggregation on the same keys, before or after the join, prevents that. A null-safe join
    shares its shuffle with neither, so the skew join optimisation always applies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key also occurs in ``other_df``, which should have no hot keys."""
    return lookup_join(df, other_df.select(*keys), keys, "left_semi")


def repartition_to_max_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the session's maximum parallelism, ahead of expensive per-row work.

    Adaptive query execution sizes partitions by bytes, and would give all that work to a few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def repartition_small_scan(
    df: DataFrame, splits_per_core: float, *partition_cols: str
) -> DataFrame:
    """Repartition a scan across all cores if it has at most ``splits_per_core`` splits per core.

    A few compressed megabytes form a single row group, which one task must read, but can take
    seconds to match or parse. Larger inputs are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= splits_per_core * num_cores
    return df.repartition(num_cores, *partition_cols) if is_small else df
