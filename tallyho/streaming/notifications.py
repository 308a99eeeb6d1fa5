"""Notifications from the error-rate alarm: at most one in half an hour, with the worst URL.

Responses are counted per second, failures also by URL. Once a window has ended and
``lateness`` has passed, its verdict stands. Of the windows with an alarm, in time order, one
notifies if it ends at least ``pause`` after the one that notified last; that time is handed
from batch to batch, so neither batches nor restarts change who is called when.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.logs import status_class, strict_url
from tallyho.operators.ranking import top_k
from tallyho.operators.sliding import seconds, sums_from_panes
from tallyho.plans.weblogs import alarm_verdicts, parsed_log
from tallyho.streaming.ranges import RangeTable
from tallyho.streaming.sinks import partition_values, read_batch, write_batch
from tallyho.streaming.windows import pane_counts, pane_table

_PROGRESS = "latest long, closed long, notified long, late long"


def spaced(times: np.ndarray, pause: int, last: int | None = None) -> list[int]:
    """Of ascending ``times`` the first, and then each that is at least ``pause`` after the one
    taken before; ``last`` was taken already."""
    taken, at = [], 0 if last is None else int(np.searchsorted(times, last + pause))
    while at < len(times):
        taken.append(int(times[at]))
        at = int(np.searchsorted(times, taken[-1] + pause))
    return taken


class AlarmNotifications:
    """The job on a stream of log lines, with its output folder and settings."""

    def __init__(self, out_path: str, width: str = "300 seconds", pause: str = "30 minutes", lateness: str = "10 minutes",
                 min_events: int = 100, max_ratio: float = 0.5) -> None:
        self.out_path, self.width, self.pause, self.lateness = out_path, seconds(width), seconds(pause), seconds(lateness)
        self.limits = (min_events, max_ratio)

    def start(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Write each notification under ``<out>/notifications`` as its window closes. Lines that
        come more than ``lateness`` behind the newest are counted in ``<out>/_progress``; they
        no longer change a notification."""
        writer = lines.writeStream.foreachBatch(self._handle).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def sent(self, spark: SparkSession) -> DataFrame:
        """All notifications so far."""
        return spark.read.parquet(f"{self.out_path}/notifications").drop("batch_id")

    def due(self, spark: SparkSession) -> DataFrame:
        """What would still be sent if no more lines came, for an input that has an end."""
        batch_id = max(int(v) for v in partition_values(spark, f"{self.out_path}/_progress", "batch_id"))
        state = read_batch(spark, f"{self.out_path}/_progress", batch_id, _PROGRESS).first()
        return self._notify(self._panes(spark), batch_id, state["closed"], state["latest"] and state["latest"] + self.width, state["notified"])

    def _panes(self, spark: SparkSession) -> RangeTable:
        return pane_table(spark, self.out_path, self.width, 1)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        spark, panes = batch.sparkSession, self._panes(batch.sparkSession)
        state = read_batch(spark, f"{self.out_path}/_progress", batch_id - 1, _PROGRESS)
        latest, closed, notified, late = state.first() if state else (None, None, None, 0)
        log = parsed_log(batch)
        kind = status_class(F.col("matched"), F.col("status"))
        counts = pane_counts(
            log.select("arrival_ts", kind.alias("kind"), F.when(kind == "failure", strict_url(F.col("matched"), F.col("request"))).alias("url")),
            "arrival_ts", 1, ["url"], {k: (F.col("kind") == k).cast("long") for k in ("success", "failure")}).persist()
        panes.add(counts, batch_id)
        newest, behind = counts.agg(F.max("_p"), F.sum(F.when(F.col("_p") < closed, F.col("_rows")))).first()
        latest = max((x for x in (latest, newest) if x is not None), default=None)
        # windows that end at this second or before are closed
        until = None if latest is None else max(latest - self.lateness, closed or 0)
        found = self._notify(panes, batch_id, closed, until, notified)
        write_batch(found, f"{self.out_path}/notifications", batch_id)
        last = read_batch(spark, f"{self.out_path}/notifications", batch_id).agg(F.max(F.unix_seconds("sent_at"))).first()[0]
        write_batch(spark.createDataFrame([(latest, until, last or notified, late + (behind or 0))], _PROGRESS),
                    f"{self.out_path}/_progress", batch_id)
        counts.unpersist()

    def _notify(self, panes: RangeTable, batch_id: int, closed: int | None, until: int | None, notified: int | None) -> DataFrame:
        """Notifications of the windows that end after ``closed`` and at ``until`` or before."""
        spark, width = panes.spark, self.width
        # the first second that such a window can hold
        first = None if closed is None else closed - width + 1
        ranges = [] if until is None else [r for r in panes.ranges()
                                           if r <= until // panes.width and (first is None or r >= first // panes.width)]
        stored = panes.read(batch_id, ranges)
        if stored is None:
            return spark.createDataFrame([], "sent_at timestamp, success long, failure long, ratio double, worst_url string")
        if first is not None:
            stored = stored.where(F.col("_p") >= first)
        sums = stored.groupBy("_p").agg(*(F.sum(c).alias(c) for c in ("success", "failure", "_rows")))
        windows = alarm_verdicts(sums_from_panes(sums, width, 1, ["success", "failure"], [], first, until - width), *self.limits)
        # one number for each second with an alarm, whatever the traffic
        ends = windows.where("verdict = 'alarm'").select(F.unix_seconds("window_end").alias("end")).toArrow()["end"].to_numpy()
        sent = spark.createDataFrame([(t,) for t in spaced(np.sort(ends), self.pause, notified)], "end long")
        seconds_of = sent.select("end", F.explode(F.sequence(F.col("end") - width, F.col("end") - 1)).alias("_p"))
        failures = stored.where("failure > 0").join(seconds_of, "_p").groupBy("end", "url").agg(F.sum("failure").alias("n"))
        worst = top_k(failures, ["end"], [F.desc("n"), F.asc("url")], 1).select("end", F.col("url").alias("worst_url"))
        return windows.withColumn("end", F.unix_seconds("window_end")).join(sent, "end", "left_semi").join(worst, "end", "left") \
            .select(F.col("window_end").alias("sent_at"), "success", "failure", "ratio", "worst_url")
