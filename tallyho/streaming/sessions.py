"""Live clickstream sessions kept per client across micro-batches.

Each batch is split into sessions like a table, and these are merged with the sessions that
the previous batch stored: pieces of one client that lie within ``gap`` of each other are
one session. A stored session keeps the times of its first clicks, so hits that arrive
behind newer ones take their right place. No hit is dropped, however late it is; sessions
stay in store for ``lateness`` after they close, and a hit that comes later than that
counts as a session of its own.

Every batch publishes all open sessions under ``<out>/snapshot/batch_id=<id>``: those seen
within ``gap`` of the latest time in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.operators.sessions import latest, sessionize
from tallyho.operators.sliding import seconds
from tallyho.streaming.sinks import partition_values, read_batch, write_batch

STORED_SESSIONS = ("ip string, session_start timestamp, last_seen timestamp, session_length long, "
                   "clickstream array<struct<arrival_ts: timestamp, seq: long, url: string>>")


def merge_sessions(pieces: DataFrame, gap: str | int, max_clicks: int) -> DataFrame:
    """Join pieces of sessions (columns as in STORED_SESSIONS) that lie within ``gap``.

    A client has few pieces, since those of one batch are more than ``gap`` apart.
    """
    client = "PARTITION BY ip ORDER BY session_start, last_seen ROWS BETWEEN UNBOUNDED PRECEDING AND"
    reach = F.expr(f"max(last_seen) OVER ({client} 1 PRECEDING)")
    apart = F.unix_micros("session_start") - F.unix_micros("reach") > seconds(gap) * 1_000_000
    return (pieces.withColumn("reach", reach)
            .withColumn("opens", F.when(F.col("reach").isNull() | apart, F.col("session_start")))
            .withColumn("first_seen", F.expr(f"max(opens) OVER ({client} CURRENT ROW)"))
            .groupBy("ip", "first_seen")
            .agg(F.max("last_seen").alias("last_seen"),
                 F.sum("session_length").alias("session_length"),
                 F.slice(F.sort_array(F.flatten(F.collect_list("clickstream"))), 1, max_clicks)
                 .alias("clickstream"))
            .withColumnRenamed("first_seen", "session_start"))


def _seen_within(sessions: DataFrame, span_s: int) -> DataFrame:
    """Sessions last seen at most ``span_s`` seconds before the latest of all."""
    return sessions.where(F.col("last_seen") >= latest(sessions, "last_seen")
                          - F.expr(f"INTERVAL {span_s} SECONDS"))


def open_sessions_stream(events: DataFrame, out_path: str, checkpoint: str,
                         gap: str = "30 minutes", max_clicks: int = 10,
                         lateness: str = "10 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep sessions per client across batches of ``ip, arrival_ts, seq, url`` events and
    publish all open sessions after each."""
    stored_path, snap_path = f"{out_path}/_sessions", f"{out_path}/snapshot"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hits = batch.withColumn("hit", F.struct("arrival_ts", "seq", "url")).persist()
        pieces = sessionize(hits, "ip", "arrival_ts", "seq", "hit", gap, max_clicks)
        previous = read_batch(spark, stored_path, batch_id - 1, STORED_SESSIONS)
        if previous is not None:
            pieces = merge_sessions(
                _seen_within(previous, seconds(gap) + seconds(lateness)).unionByName(pieces),
                gap, max_clicks)
        write_batch(pieces, stored_path, batch_id)
        hits.unpersist()
        stored = read_batch(spark, stored_path, batch_id, STORED_SESSIONS)
        write_batch(_seen_within(stored, seconds(gap))
                    .withColumn("clickstream", F.col("clickstream.url")), snap_path, batch_id)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _latest_batch(spark: SparkSession, path: str) -> int:
    return max(int(v) for v in partition_values(spark, path, "batch_id"))


def latest_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The open sessions published after the most recent batch."""
    path = f"{out_path}/snapshot"
    return read_batch(spark, path, _latest_batch(spark, path))


def session_state(spark: SparkSession, out_path: str) -> DataFrame:
    """The sessions that the most recent batch stored for the next one: the open ones and
    those that a late hit may still extend, with the times of their first clicks."""
    path = f"{out_path}/_sessions"
    return read_batch(spark, path, _latest_batch(spark, path), STORED_SESSIONS)
