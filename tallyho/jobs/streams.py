"""Stream jobs run over the stored tables: each table file is read as a stream source,
processed to the end of the available data, and the job's output table is returned."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import checkpoint_root
from tallyho.sources.tables import read_table, table_path
from tallyho.streaming.line_source import register_line_source
from tallyho.streaming.notifications import AlarmNotifications
from tallyho.streaming.sinks import archive, is_folder, preview, read_batches
from tallyho.streaming.sources import POST_SCHEMA, LOG_LINE_SCHEMA
from tallyho.streaming.sql import request_sql_per_batch

STATUS_COUNTS_STATEMENT = ("SELECT status, count(*) AS requests FROM requests "
                           "GROUP BY status")


def _workdir(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """A file stream over table ``name`` (a parquet file or folder of files)."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def custom_line_source(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Deliver ``text_lines`` through the replayable line source into a parquet table, in
    ``batches`` runs that go on from one checkpoint."""
    register_line_source(spark)
    work = _workdir(spark, "custom_line_source")
    lines = read_table(spark, source_dir, "text_lines").select("line_id", "value")
    low, high = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if low is None:
        return lines
    for up_to in sorted({low + (high - low) * i // batches for i in range(1, batches + 1)}):
        stream = (spark.readStream.format("tallyho_lines")
                  .option("path", table_path(source_dir, "text_lines"))
                  .option("upTo", up_to).load())
        q = (stream.writeStream.format("parquet").option("path", f"{work}/lines")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(f"{work}/lines")


def archive_posts(spark: SparkSession, source_dir: str, max_records: int = 1000) -> DataFrame:
    """Archive the post stream batch by batch, stopping after the batch that crosses
    ``max_records``; returns the archived rows with their batch id."""
    work = _workdir(spark, "archive_posts")
    q = archive(table_stream(spark, source_dir, "posts", POST_SCHEMA), f"{work}/archive",
                f"{work}/checkpoint", max_records, trigger={"availableNow": True})
    q.awaitTermination()
    return read_batches(spark, f"{work}/archive")


def preview_posts(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Show the first ``n`` post texts of each micro-batch on the console; returns the rows
    shown, with their batch id."""
    work = _workdir(spark, "preview_posts")
    posts = table_stream(spark, source_dir, "posts", POST_SCHEMA).select("post_id", "text")
    q = preview(posts, "text", n, {"availableNow": True}, f"{work}/shown", f"{work}/checkpoint")
    q.awaitTermination()
    return read_batches(spark, f"{work}/shown")


def per_batch_sql(spark: SparkSession, source_dir: str,
                  statement: str = STATUS_COUNTS_STATEMENT) -> DataFrame:
    """Run ``statement`` on each micro-batch of parsed requests (table ``requests``);
    returns the per-batch results with their batch id."""
    work = _workdir(spark, "per_batch_sql")
    q = request_sql_per_batch(table_stream(spark, source_dir, "access_log", LOG_LINE_SCHEMA),
                              statement, f"{work}/results", f"{work}/checkpoint",
                              trigger={"availableNow": True})
    q.awaitTermination()
    return read_batches(spark, f"{work}/results").withColumn("batch_id",
                                                              F.col("batch_id").cast("bigint"))


# Reference SQL: the line source delivers every stored line exactly once, unchanged.
LINES_AS_STORED_SQL = "SELECT line_id, value FROM text_lines"


def alarm_notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``access_log`` into alarm notifications; with those still due at its end."""
    work = _workdir(spark, "alarm_notifications")
    job = AlarmNotifications(work)
    job.start(table_stream(spark, source_dir, "access_log", LOG_LINE_SCHEMA), f"{work}/checkpoint",
              {"availableNow": True}).awaitTermination()
    return job.sent(spark).unionByName(job.due(spark))
