"""Running post-length statistics across micro-batches and restarts.

Posts are totalled per interval of arrival, and these totals are stored. A batch publishes the
running values anew from the first interval that it changed on: they start from the values
published for the interval before. So late posts correct all later totals, and a batch in
order costs no more than its own intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.operators.sliding import seconds
from tallyho.plans.posts import interval_lengths, running_lengths
from tallyho.streaming.ranges import RangeTable

RUNNING = ("total_posts", "total_chars", "longest_post", "peak_interval_chars")


def post_length_stats_stream(posts: DataFrame, out_path: str, checkpoint: str, interval: str = "1 second",
                             trigger: dict | None = None) -> StreamingQuery:
    """Publish the running statistics after each batch; read them with :func:`published_stats`."""
    width = max(1, 3600 // seconds(interval))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = RangeTable(spark, f"{out_path}/_intervals", "interval", width)
        stats = RangeTable(spark, f"{out_path}/stats", "interval", width)
        own = interval_lengths(batch, interval).where("interval is not null").persist()
        first = own.agg(F.min("interval")).first()[0]
        if first is not None:
            totals.add(own, batch_id)
            later = totals.read(batch_id, [r for r in totals.ranges() if r >= first // width]).where(F.col("interval") >= first) \
                .groupBy("interval").agg(F.sum("posts").alias("posts"), F.sum("chars").alias("chars"), F.max("longest").alias("longest"))
            stats.add(running_lengths(later, interval, _published_before(stats, first, batch_id)), batch_id)
        own.unpersist()

    writer = posts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _published_before(stats: RangeTable, first: int, batch_id: int) -> dict[str, int]:
    """The running values up to the interval ``first``, as of the batch before; empty if there
    is no earlier interval."""
    at = first // stats.width
    for ranges in ([at], [r for r in stats.ranges() if r < at][-1:]):
        rows = stats.read(batch_id - 1, ranges)
        row = rows and rows.where(F.col("interval") < first).orderBy(F.desc("interval"), F.desc("batch_id")).first()
        if row:
            return {c: row[c] for c in RUNNING}
    return {}


def published_stats(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest values of every interval."""
    columns = ("interval_start", "total_posts", "total_chars", "avg_length", "longest_post", "peak_interval_chars")
    return spark.read.parquet(f"{out_path}/stats").groupBy("interval") \
        .agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select("row.*")
