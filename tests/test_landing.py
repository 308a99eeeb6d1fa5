"""Lines land once, and alarms notify as a plain loop would, in whatever batches they come."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyho.functions.logs import strict_url
from tallyho.plans import weblogs
from tallyho.streaming.landing import land_lines, landed_lines
from tallyho.streaming.notifications import AlarmNotifications
from tallyho.streaming.sources import LOG_LINE_SCHEMA

from tests.streamkit import BASE, land_parquet, scratch

MESSAGE = "key binary, value binary, timestamp timestamp, partition int, offset long"


def test_copies_far_apart_land_once(spark):
    rnd = random.Random(9)
    # made-up lines, some empty or with unusual characters
    lines = [(i, BASE + dt.timedelta(seconds=i), rnd.choice(["", " ", "é\U0001F600", f"line {i}"])) for i in range(0, 3000, 7)]
    sent = [(str(i).encode(), value.encode(), ts, i % 3, k) for k, (i, ts, value) in enumerate(lines + lines[::3] + lines[:40])]
    sent.append((b"no number", b"x", BASE, 0, 9999))
    tables = []
    for seed, files in ((1, 5), (2, 2)):
        root = scratch()
        random.Random(seed).shuffle(sent)
        for name in ("a", "b"):
            part = sent[:len(sent) // 2] if name == "a" else sent[len(sent) // 2:]
            land_parquet(spark, part, MESSAGE, f"{root}/{name}", files)
            os.makedirs(f"{root}/in", exist_ok=True)
            for file in os.listdir(f"{root}/{name}"):
                os.replace(f"{root}/{name}/{file}", f"{root}/in/{name}{file}")
            stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
            land_lines(stream, f"{root}/out", f"{root}/ck", lines_per_range=500, trigger={"availableNow": True}).awaitTermination()
        tables.append(sorted(map(tuple, landed_lines(spark, f"{root}/out").collect())))
        assert spark.read.parquet(f"{root}/out/unreadable").count() == 1
    assert tables[0] == tables[1] == sorted(lines)


def test_notifications_equal_a_plain_loop(spark, sf001):
    log = spark.read.parquet(f"{sf001}/access_log.parquet").select(*LOG_LINE_SCHEMA.fieldNames()) \
        .where("arrival_ts between '2026-03-14 12:00' and '2026-03-14 16:00'").orderBy("seq").persist()
    limits = {"min_events": 20, "max_ratio": 0.02}  # many alarms, with pauses
    rows = weblogs.parsed_log(log).where("status between 500 and 599").select("arrival_ts", strict_url(F.col("matched"), F.col("request")).alias("url")).collect()
    want, last = [], None
    for w in weblogs.error_rate_alarm(log, **limits).where("verdict = 'alarm'").orderBy("window_end").collect():
        if last is None or w.window_end - last >= dt.timedelta(minutes=30):
            last = w.window_end
            urls = Counter(r.url for r in rows if w.window_start <= r.arrival_ts < w.window_end)
            want.append((last, w.success, w.failure, w.ratio, min(urls, key=lambda u: (-urls[u], u))))
    assert len(want) >= 4
    root = scratch()
    land_parquet(spark, [tuple(r) for r in log.collect()], LOG_LINE_SCHEMA, f"{root}/all", 7)
    os.makedirs(f"{root}/in")
    job = AlarmNotifications(f"{root}/out", **limits)
    for part in (range(3), range(3, 7)):
        for i in part:
            os.replace(f"{root}/all/part-{i:04d}.parquet", f"{root}/in/part-{i:04d}.parquet")
        stream = spark.readStream.schema(LOG_LINE_SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{root}/in")
        job.start(stream, f"{root}/ck", {"availableNow": True}).awaitTermination()
    sent = sorted(map(tuple, job.sent(spark).collect()))
    assert sent == want[:len(sent)] and len(sent) >= len(want) - 1
    assert sorted(sent + list(map(tuple, job.due(spark).collect()))) == want
