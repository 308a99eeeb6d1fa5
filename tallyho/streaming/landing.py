"""Land messages of a topic in a table that holds each line once.

Topics deliver at least once and keep order only within a partition. A line's number is its
message key, and the landed table is kept by ranges of that number. A batch looks up its keys in
the ranges that it touches, so a second copy is recognised however late it comes, and the
lookup does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.streaming.ranges import RangeTable
from tallyho.streaming.sinks import write_batch

LINES_PER_RANGE = 1_000_000


def land_lines(messages: DataFrame, out_path: str, checkpoint: str, lines_per_range: int = LINES_PER_RANGE,
               trigger: dict | None = None) -> StreamingQuery:
    """Land ``messages`` (Kafka columns; key: the line's number as text, value: the line).

    The first copy of a line stays; :func:`landed_lines` reads the table. Messages whose key is
    no number are kept as they are under ``<out>/unreadable``. ``lines_per_range`` belongs to the
    table and must not change.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = RangeTable(spark, f"{out_path}/lines", "seq", lines_per_range)
        seq = F.decode("key", "UTF-8").try_cast("long")
        lines = batch.select(seq.alias("seq"), F.col("timestamp").alias("arrival_ts"), F.decode("value", "UTF-8").alias("value")) \
            .where("seq is not null").dropDuplicates(["seq"]).persist()
        known = table.read(batch_id - 1, table.ranges_of(lines))
        table.add(lines if known is None else lines.join(known.select("seq"), "seq", "left_anti"), batch_id)
        lines.unpersist()
        unreadable = batch.where(seq.isNull())
        if not unreadable.isEmpty():
            write_batch(unreadable, f"{out_path}/unreadable", batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def landed_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """``seq, arrival_ts, value`` of every landed line."""
    return spark.read.parquet(f"{out_path}/lines").select("seq", "arrival_ts", "value")
