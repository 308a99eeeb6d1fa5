"""Running totals and maxima along an ordered key, computed in two levels.

A running aggregate has no partition key, so a plain ``Window.orderBy(key)`` moves every
row into one task. Here rows are cut into blocks of consecutive key values: running
values are taken inside each block (one task per block), block totals get their own
running values over the block table (one row per block, small), and the two are combined
with a join on the block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_aggregates(df: DataFrame, order_col: str, sums: Sequence[str] = (),
                       maxes: Sequence[str] = (), block_size: int = 3600,
                       prefix: str = "running_") -> DataFrame:
    """Add ``<prefix><col>`` for each column: its running sum (``sums``) or running maximum
    (``maxes``) over all rows with ``order_col`` up to and including the current one.

    ``order_col`` must be integral and unique per row (e.g. an interval number); rows
    without it are left out.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")
    base = df.where(F.col(order_col).isNotNull()).withColumn("_blk", blk)
    inside = Window.partitionBy("_blk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        "*",
        *[F.sum(c).over(inside).alias(f"_ls_{c}") for c in sums],
        *[F.max(c).over(inside).alias(f"_lm_{c}") for c in maxes])
    totals = base.groupBy("_blk").agg(*[F.sum(c).alias(f"_bs_{c}") for c in sums],
                                      *[F.max(c).alias(f"_bm_{c}") for c in maxes])
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "_blk",
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_ps_{c}") for c in sums],
        *[F.max(f"_bm_{c}").over(before).alias(f"_pm_{c}") for c in maxes])
    # every block has totals; a left join adds no filter to one side, so both share one scan
    out = local.join(carried, "_blk", "left")
    for c in sums:
        out = out.withColumn(prefix + c, F.col(f"_ls_{c}") + F.col(f"_ps_{c}"))
    for c in maxes:
        out = out.withColumn(prefix + c, F.greatest(F.col(f"_lm_{c}"), F.col(f"_pm_{c}")))
    drop = ["_blk"] + [f"_{t}_{c}" for c in sums for t in ("ls", "ps")] \
        + [f"_{t}_{c}" for c in maxes for t in ("lm", "pm")]
    return out.drop(*drop)
