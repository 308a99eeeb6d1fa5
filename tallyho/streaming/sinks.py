"""Micro-batch sinks keyed by batch id.

A ``foreachBatch`` function may run again for the same batch id after a failure. Each
sink here writes a batch's rows to ``<path>/batch_id=<id>``: a completed batch folder is
kept as it is, an unfinished attempt is replaced, so readers of ``<path>`` see every batch
exactly once.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.streaming.sources import CORRUPT_COLUMN, POST_SCHEMA

_COMPLETE = "_COMPLETE"  # marks a whole batch; clusters may turn Spark's own marker off


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """Values ``v`` of the sub-folders ``<path>/<name>=v`` (one listing of ``path``)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{name}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(jpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def write_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _mark(spark: SparkSession, path: str) -> None:
    """Create an empty file; readers of the folder ignore names that start with ``_``."""
    write_file(spark, path)


def claim(spark: SparkSession, path: str) -> None:
    """Tie ``path`` to the running stream, whose id lives in its checkpoint.

    Batch ids start at 0 again under a new checkpoint, so its batches would be taken for
    replays of those that lie here already.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None or path_exists(spark, f"{path}/_query-{query}"):
        return
    if has_batches(spark, path) or partition_values(spark, path, "range"):
        raise ValueError(f"{path} holds the output of another stream or checkpoint; "
                         "give this one an output folder of its own")
    _mark(spark, f"{path}/_query-{query}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=<id>``.

    A batch whose folder is already complete (replayed after its output was committed) is
    not written again; an unfinished attempt of the same batch by this sink is replaced.
    Inside a stream, output that belongs to another checkpoint is an error.
    """
    spark, folder = df.sparkSession, batch_path(path, batch_id)
    claim(spark, path.rstrip("/"))
    if path_exists(spark, f"{folder}/{_COMPLETE}"):
        return
    df.write.mode("overwrite").format(fmt).save(folder)
    _mark(spark, f"{folder}/{_COMPLETE}")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema=None) -> DataFrame | None:
    """One batch's rows, or None when that batch wrote nothing under ``path``."""
    folder = batch_path(path, batch_id)
    if batch_id < 0 or not path_exists(spark, f"{folder}/{_COMPLETE}"):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written under ``path`` (column ``batch_id`` included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def whole_batches(spark: SparkSession, path: str, batch_id: int | str = "*") -> list[int]:
    """Ids of the batches under ``path`` that are complete (or only ``batch_id``, if it is)."""
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/batch_id={batch_id}/{_COMPLETE}")
    return sorted(int(st.getPath().getParent().getName().removeprefix("batch_id=")) for st in fs.globStatus(jpath) or [])


def has_batches(spark: SparkSession, path: str) -> bool:
    return bool(partition_values(spark, path, "batch_id"))


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Process everything available, then stop the query."""
    query.processAllAvailable()
    query.stop()
    return query


# --------------------------------------------------------------------------- archive

def archive(stream: DataFrame, path: str, checkpoint: str, max_records: int = 1000,
            files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Write each non-empty micro-batch to its own folder ``<path>/batch_id=<id>`` and stop
    after the batch that takes the total above ``max_records``.

    The crossing batch is written whole; later batches are skipped. Each batch stores the
    running total beside the data (``<path>/_totals``), so it survives restarts and the
    next batch reads one row. ``files_per_batch`` merges a batch into that many files (one task
    per file); by default each task writes its own file.
    """
    totals_path = f"{path.rstrip('/')}/_totals"
    state = {"done": False}

    def total_before(spark: SparkSession, batch_id: int) -> int:
        previous = read_batch(spark, totals_path, batch_id - 1)
        return 0 if previous is None else int(previous.first()["total"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        total = total_before(spark, batch_id)
        if total <= max_records and not batch.isEmpty():
            data = batch.coalesce(files_per_batch) if files_per_batch else batch
            write_batch(data, path, batch_id)
            total += spark.read.parquet(batch_path(path, batch_id)).count()
        # every batch records the running total, so the next one reads a single row
        write_batch(spark.createDataFrame([(total,)], "total bigint"), totals_path, batch_id)
        if total > max_records:
            state["done"] = True

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    query = writer.start()

    def watch() -> None:
        while query.isActive:
            if state["done"]:
                query.stop()
                return
            time.sleep(0.2)

    threading.Thread(target=watch, daemon=True).start()
    return query


def archived_total(spark: SparkSession, path: str) -> int:
    """Records archived so far (the running total of the latest batch)."""
    totals_path = f"{path.rstrip('/')}/_totals"
    ids = [int(v) for v in partition_values(spark, totals_path, "batch_id")]
    if not ids:
        return 0
    return int(read_batch(spark, totals_path, max(ids)).first()["total"])


# --------------------------------------------------------------------------- preview

def preview(stream: DataFrame, column: str | None = None, n: int = 10,
            trigger: dict | None = None, shown_path: str | None = None,
            checkpoint: str | None = None) -> StreamingQuery:
    """Print ``column`` (default: all) of the first ``n`` records of each micro-batch on the
    console. ``shown_path`` keeps these records, by batch id."""

    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.limit(n)
        if shown_path:
            write_batch(first, shown_path, batch_id)
            first = read_batch(batch.sparkSession, shown_path, batch_id)
        print(f"Batch {batch_id}")
        (first.select(column) if column else first).show(n, truncate=False)

    writer = stream.writeStream.foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --------------------------------------------------------------------------- landing

def land_posts(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Land JSON post records: rows that fit the schema go to ``table_path``, the text of
    records that do not to ``quarantine_path``; both keyed by batch id."""
    cols = [f.name for f in POST_SCHEMA.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col(CORRUPT_COLUMN).isNull()).select(*cols)
        bad = batch.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
            F.col(CORRUPT_COLUMN).alias("record"))
        write_batch(good, table_path, batch_id)
        write_batch(bad, quarantine_path, batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def landed_posts(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed post table (without the batch id)."""
    return read_batches(spark, table_path).select(*[f.name for f in POST_SCHEMA.fields])
