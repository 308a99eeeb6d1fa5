"""Streaming jobs replayed file by file equal their batch forms; restarts lose and repeat
nothing."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tallyho.plans import posts as post_plans
from tallyho.plans import weblogs
from tallyho.streaming.sinks import read_batches
from tallyho.streaming.sources import LOG_LINE_SCHEMA, POST_SCHEMA, read_log_lines
from tallyho.streaming.sql import agent_counts_per_batch
from tallyho.streaming.stats import post_length_stats_stream, published_stats

from tests.streamkit import BASE, land_parquet, log_line, scratch


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows, t = [], BASE
    urls = ["/cart", "/checkout", "/department/golf/products", "/product/1", "/product/2",
            "/department/fan%20shop/products", "/login"]
    for i in range(n):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 2, 3, 5, 40]))
        ip = rnd.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", None])
        status = rnd.choice([200, 200, 200, 500, 503, 404])
        value = log_line(ip, t, rnd.choice(urls), status)
        if i % 37 == 0:
            value = "malformed line"  # made-up unparseable line
        rows.append((i + 1, t, value))
    rows.append(rows[10])  # a repeated row
    rows.sort(key=lambda r: (r[1], r[0]))
    return rows


def _stream(spark, folder):
    return read_log_lines(spark, folder, max_files_per_trigger=1)


def _same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb


def test_agent_counts_per_batch_sum_to_totals(spark):
    root = scratch()
    rows = _rows()
    land_parquet(spark, rows, LOG_LINE_SCHEMA, f"{root}/in", 3)
    q = agent_counts_per_batch(_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/ck",
                               trigger={"availableNow": True})
    q.awaitTermination()
    per_batch = read_batches(spark, f"{root}/out")
    assert per_batch.select("batch_id").distinct().count() == 3
    got = per_batch.groupBy("agent").agg(F.sum("total").alias("total"))
    want = weblogs.batch_agent_counts(spark.createDataFrame(rows, LOG_LINE_SCHEMA))
    _same(got, want)


def test_post_length_stats_stream_keeps_running_totals(spark):
    root = scratch()
    rnd = random.Random(3)
    posts, t = [], BASE
    for i in range(300):
        t = t + dt.timedelta(milliseconds=rnd.choice([100, 400, 1500]))
        # made-up post texts, some with characters outside the BMP
        text = rnd.choice([None, "", "hi #a", "café \U0001F600 #b #b", "x" * 50])
        posts.append((i, t, t, i % 7, f"@u{i % 7}", "en", text))
    land_parquet(spark, posts, POST_SCHEMA, f"{root}/in", 3)

    def start():
        stream = (spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/in"))
        return post_length_stats_stream(stream, f"{root}/out", f"{root}/ck",
                                        trigger={"availableNow": True})

    for _ in range(2):
        start().awaitTermination()
    got = published_stats(spark, f"{root}/out")
    table = spark.createDataFrame(posts, POST_SCHEMA)
    want = post_plans.post_length_stats(table)
    assert got.count() > 50
    _same(got.select(*want.columns), want)
