"""Gap-based sessions, with no client's rows ever gathered or sorted.

A session ends when a client's next row comes more than ``gap`` later. Two rows in one pane of
time that is no longer than the gap always belong together, so each client's rows are first
summed up per pane, in the tasks that read them. Only these sums are put in order: a crawler
that sends half of all rows has one for each half-hour, as a visitor has. Sessions follow from
the last time of a pane and the first time of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.sliding import seconds

_US = 1_000_000


def _pane(ts: str, gap: str | int, pane: str | int | None) -> Column:
    width = seconds(gap if pane is None else pane)
    if not 0 < width <= seconds(gap):
        raise ValueError("a pane must be longer than nothing and no longer than the gap")
    return F.floor(F.unix_micros(ts) / (width * _US)).alias("_pane")


def _with_sessions(panes: DataFrame, gap: str | int) -> DataFrame:
    """Panes (_key, _pane, _first, _last) with ``session_start``, the time of the session's first row."""
    order = Window.partitionBy("_key").orderBy("_pane")
    apart = F.unix_micros("_first") - F.unix_micros("_before") > seconds(gap) * _US
    return (panes.withColumn("_before", F.lag("_last").over(order))
            .withColumn("_opens", F.when(F.col("_before").isNull() | apart, F.col("_first")))
            .withColumn("session_start", F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("_before", "_opens"))


def sessionize(events: DataFrame, key: str, ts: str, order: str, value: str,
               gap: str | int = "30 minutes", max_clicks: int = 10, pane: str | int | None = None) -> DataFrame:
    """One row per session: ``key, session_start, last_seen, session_length, clickstream``.

    ``clickstream`` holds ``value`` of the first ``max_clicks`` rows by ``ts`` and ``order``,
    repeats kept. ``key`` may be null, a client of its own. The first rows of a pane are picked
    where they are read; no more than ``max_clicks`` of them leave a task.
    """
    rows = events.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.col(order).alias("_order"),
                         F.col(value).alias("_value"), _pane(ts, gap, pane))
    panes = rows.groupBy("_key", "_pane").agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    first = rows.withColumn("_n", F.row_number().over(Window.partitionBy("_key", "_pane").orderBy("_ts", "_order"))) \
        .where(F.col("_n") <= max_clicks).groupBy(F.col("_key").alias("_k"), F.col("_pane").alias("_p")) \
        .agg(F.sort_array(F.collect_list(F.struct("_n", "_value"))).alias("_clicks"))
    known = _with_sessions(panes, gap) \
        .withColumn("_nth", F.row_number().over(Window.partitionBy("_key", "session_start").orderBy("_pane")))
    # every pane has a row, so the first clicks lie in as many panes at most
    clicks = F.when(F.col("_nth") <= max_clicks, F.struct("_pane", F.col("_clicks._value").alias("_value")))
    return (known.join(first, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_pane") == F.col("_p")), "left")
            .groupBy("_key", "session_start")
            .agg(F.max("_last").alias("last_seen"), F.sum("_rows").alias("session_length"),
                 F.slice(F.flatten(F.sort_array(F.collect_list(clicks)).getField("_value")), 1, max_clicks).alias("clickstream"))
            .withColumnRenamed("_key", key))


def session_totals(events: DataFrame, key: str, ts: str, order: str, value: str,
                   gap: str | int = "30 minutes", pane: str | int | None = None) -> DataFrame:
    """One row per session without the click list: ``key, session_start, last_seen,
    session_length, first_value`` (``value`` of the session's first row)."""
    panes = events.groupBy(F.col(key).alias("_key"), _pane(ts, gap, pane)).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.min_by(F.struct(F.col(value).alias("v")), F.struct(ts, order)).alias("_value"))
    return (_with_sessions(panes, gap).groupBy("_key", "session_start")
            .agg(F.max("_last").alias("last_seen"), F.sum("_rows").alias("session_length"),
                 F.min_by("_value", "_pane").getField("v").alias("first_value"))
            .withColumnRenamed("_key", key))


def latest(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the largest value of ``column`` (evaluated once per query)."""
    return df.agg(F.max(column)).scalar()
