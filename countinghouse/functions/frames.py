"""DataFrame helpers for joins, unions and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose join key appears in ``right``, matching nulls.

    If ``right`` is small, Spark broadcasts its keys and avoids shuffling ``left``, which it would
    shuffle as the inner side of an outer or anti join. Use this to prefilter a large table.
    """
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, regardless of size.

    Broadcasts are collected on the driver first. Spark limits each one but not their total size,
    so a loop would send its state to the driver on every iteration. A sort-merge join can also
    spill to disk and have its skewed partitions split.
    """
    return df.hint("merge")


def skew_join_key(key: str) -> Column:
    """Return a grouping key as an aggregate, for joining the groups back to skewed data.

    Spark splits a skewed join only if both sides come directly from a shuffle. Joining on the key
    itself would reuse the aggregation's partitioning; this adds one shuffle of the small side.
    """
    return F.max(key)


def struct_grouping_key(*columns: str) -> Column:
    """Combine columns into a struct grouping key named ``group``, for use after a skewed join.

    Spark does not split a skewed join if the next aggregation can reuse its partitioning. This key
    prevents that reuse, so the join is split and only partial aggregates are shuffled.
    """
    return struct(*columns).alias("group")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Create a small DataFrame from column values, embedded in the plan with no Python task."""
    return spark.createDataFrame(pa.table(values))
