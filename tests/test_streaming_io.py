"""Archive, landing, preview and the custom line source."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyho.streaming.line_source import _Lines, register_line_source
from tallyho.streaming.sinks import archive, archived_total, land_posts, landed_posts, preview
from tallyho.streaming.sources import POST_SCHEMA, read_post_json, write_post_json

from tests.streamkit import BASE, land_parquet, scratch


def _posts(n, start=0):
    t = BASE
    # made-up posts for the tests
    return [(start + i, t + dt.timedelta(seconds=i), t + dt.timedelta(seconds=i, microseconds=7),
             i % 5, f"@a{i % 5}", None if i % 4 == 0 else "en",
             None if i % 9 == 0 else f"post {i} #tag{i % 3} \U0001F600") for i in range(n)]


def test_archive_stops_after_crossing_batch(spark):
    root = scratch()
    sizes = [600, 0, 400, 5, 9]
    os.makedirs(f"{root}/in")
    start = 0
    for i, size in enumerate(sizes):
        df = spark.createDataFrame(_posts(size, start), POST_SCHEMA).coalesce(1)
        df.write.mode("overwrite").parquet(f"{root}/tmp{i}")
        for name in os.listdir(f"{root}/tmp{i}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{root}/tmp{i}/{name}", f"{root}/in/part-{i}.parquet")
        start += size
    stream = spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", 1) \
        .parquet(f"{root}/in")
    q = archive(stream, f"{root}/out", f"{root}/ck", max_records=1000,
                trigger={"availableNow": True})
    q.awaitTermination(120)
    assert archived_total(spark, f"{root}/out") == 1005
    folders = sorted(n for n in os.listdir(f"{root}/out") if n.startswith("batch_id="))
    assert len(folders) == 3
    data = spark.read.parquet(f"{root}/out").where(F.col("batch_id").isNotNull())
    assert data.count() == 1005


def test_land_posts_exactly_once_with_quarantine(spark):
    root = scratch()
    rows = _posts(300)
    src = spark.createDataFrame(rows, POST_SCHEMA)
    write_post_json(src.where("post_id < 150").coalesce(1), f"{root}/in")
    with open(f"{root}/in/bad.json", "w") as fh:
        fh.write('{"post_id": "not a number", "text": "x"}\n')  # made-up bad record
    q = land_posts(read_post_json(spark, f"{root}/in", 1), f"{root}/table",
                   f"{root}/quarantine", f"{root}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    write_post_json(src.where("post_id >= 150").coalesce(2), f"{root}/in2")
    for name in os.listdir(f"{root}/in2"):
        if name.endswith(".json"):
            os.replace(f"{root}/in2/{name}", f"{root}/in/z-{name}")
    q = land_posts(read_post_json(spark, f"{root}/in", 1), f"{root}/table",
                   f"{root}/quarantine", f"{root}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    landed = landed_posts(spark, f"{root}/table")
    assert landed.count() == 300
    assert landed.exceptAll(src).count() == 0 and src.exceptAll(landed).count() == 0
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_preview_prints_batches(spark, capfd):
    root = scratch()
    land_parquet(spark, _posts(30), POST_SCHEMA, f"{root}/in", 2)
    stream = spark.readStream.schema(POST_SCHEMA).parquet(f"{root}/in")
    q = preview(stream, "text", 10, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.lastProgress is not None
    printed = capfd.readouterr().out
    assert "Batch 0" in printed
    shown = [line for line in printed.splitlines() if line.startswith("|")]
    assert len(shown) == 11 * printed.count("Batch ")  # a header and ten rows


def test_line_source_delivers_each_line_once_across_restarts(spark):
    register_line_source(spark)
    root = scratch()
    # made-up text lines, including empty, blank, tab and non-ASCII values
    values = ["", "  ", "a\tb", "café", "\U0001F600 x", "plain"]
    rows = [(i, values[i % len(values)] + (str(i) if i % 3 else "")) for i in range(1, 501)]
    schema = "line_id bigint, value string"
    land_parquet(spark, rows[:200], schema, f"{root}/lines", 2)

    def run():
        stream = (spark.readStream.format("tallyho_lines").option("path", f"{root}/lines")
                  .option("numPartitions", 3).load())
        q = (stream.writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    run()
    land_parquet(spark, rows[200:], schema, f"{root}/lines2", 3)
    for name in os.listdir(f"{root}/lines2"):
        os.replace(f"{root}/lines2/{name}", f"{root}/lines/z{name}")
    run()
    run()
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == 500
    assert sorted(map(tuple, got.collect())) == rows


def test_line_source_goes_on_from_one_limit_to_the_next(spark):
    register_line_source(spark)
    root = scratch()
    rows = [(i, f"line {i}") for i in range(-20, 81)]  # made-up lines, ids below zero too
    land_parquet(spark, rows, "line_id bigint, value string", f"{root}/lines", 2)
    for up_to in (-5, 30, 80):
        stream = (spark.readStream.format("tallyho_lines").option("path", f"{root}/lines")
                  .option("upTo", up_to).option("linesPerPartition", 7).load())
        stream.writeStream.format("parquet").option("path", f"{root}/out") \
            .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start() \
            .awaitTermination()
        got = sorted(map(tuple, spark.read.parquet(f"{root}/out").collect()))
        assert got == [r for r in rows if r[0] <= up_to]
    assert len([n for n in os.listdir(f"{root}/ck/commits") if n.isdigit()]) == 3


def test_line_source_splits_by_lines_however_far_apart_their_ids_are(spark):
    root = scratch()
    far = 10**12
    rows = [(far * (i // 100) + i, f"line {i}") for i in range(400)]  # made-up lines
    for k in range(4):
        land_parquet(spark, rows[100 * k:100 * (k + 1)], "line_id bigint, value string", f"{root}/lines/part={k}", 1)
    land_parquet(spark, rows, "line_id bigint, value string", f"{root}/mixed", 1)
    for path, options, most in ((f"{root}/lines", {}, 4), (f"{root}/lines", {"numPartitions": "2"}, 2), (f"{root}/mixed", {}, 4),
                                (f"{root}/lines", {"linesPerPartition": "10"}, 40)):
        source = _Lines({"path": path} | options)
        ranges = source.split(-1, source.last())
        assert len(ranges) == most
        read = [row for part in ranges for batch in source.read(part) for row in batch.to_pylist()]
        assert [(r["line_id"], r["value"]) for r in read] == rows
    assert not source.split(1000, far)


def test_output_of_another_checkpoint_is_refused(spark):
    root = scratch()
    land_parquet(spark, _posts(30), POST_SCHEMA, f"{root}/in", 2)

    def run(checkpoint):
        stream = spark.readStream.schema(POST_SCHEMA).parquet(f"{root}/in")
        archive(stream, f"{root}/out", checkpoint, trigger={"availableNow": True}).awaitTermination()

    run(f"{root}/ck")
    run(f"{root}/ck")
    assert archived_total(spark, f"{root}/out") == 30
    with pytest.raises(StreamingQueryException, match="another stream or checkpoint"):
        run(f"{root}/ck2")
    assert archived_total(spark, f"{root}/out") == 30


def test_kafka_records_decode_to_log_lines(spark):
    from tallyho.plans.weblogs import department_traffic
    from tallyho.streaming.sources import kafka_records_to_lines

    t = BASE
    # made-up Kafka records carrying log lines as UTF-8 bytes
    lines = ['10.0.0.1 - - [14/Mar/2026:12:00:00 +0000] "GET /department/fan%20shop/products '
             'HTTP/1.1" 200 5 "-" "x y"', "café GET /department/golf/x y z w"]
    records = spark.createDataFrame(
        [(b"k", v.encode("utf-8"), t, i) for i, v in enumerate(lines)],
        "key binary, value binary, timestamp timestamp, offset bigint")
    decoded = kafka_records_to_lines(records)
    assert [r.value for r in decoded.orderBy("seq").collect()] == lines
    assert [r.department for r in department_traffic(decoded).collect()] == ["fan%20shop"]
