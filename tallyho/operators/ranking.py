"""Ranking with ties, per group and over all rows.

The helpers for groups use ranking window functions filtered by a constant bound, which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle: each map task keeps only the rows
that can still make the cut, so a hot group never ships all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows whose ordering value is among the ``n`` best distinct values of their group.

    ``rank`` is 1 + the number of distinct better values, so ties share a rank and a
    group may return more than ``n`` rows. ``n <= 0`` returns no rows.
    """
    if n <= 0:
        return df.withColumn(rank_col, F.lit(0)).limit(0)
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total order (ties broken by ``order``)."""
    if k <= 0:
        return df.withColumn(rank_col, F.lit(0)).limit(0)
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rows_below(df: DataFrame, value_col: str, blocks: int = 256) -> DataFrame:
    """For each distinct number in ``value_col``: ``below``, how many rows have a smaller one or
    null. Null itself is left out, as nothing is below it.

    Rows are counted per value first. Values are dealt into ranges of about equal size, counted
    up within each range, and the totals of the ranges before it are added, so no task sees all.
    """
    counts = df.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values = counts.where("value is not null")
    edges = sorted(set(values.select(F.col("value").cast("double")).approxQuantile("value", [i / blocks for i in range(1, blocks)], 0.2 / blocks)))
    edge_list = F.array(*map(F.lit, edges)).cast("array<double>")
    placed = values.withColumn("block", F.size(F.filter(edge_list, lambda edge: edge <= F.col("value").cast("double"))))
    missing = counts.where("value is null").select(F.lit(-1).alias("block"), "n")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    earlier = placed.select("block", "n").union(missing).groupBy("block").agg(F.sum("n").alias("total")) \
        .select("block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("block").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(earlier, "block") \
        .select("value", (F.col("earlier") + F.col("within")).alias("below"))
