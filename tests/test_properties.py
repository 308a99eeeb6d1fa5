"""Properties of the custom operators: totals are preserved and results do not depend on
how rows are partitioned, chunked or blocked."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyho.operators.sessions import sessionize
from tallyho.operators.running import running_aggregates
from tallyho.plans import weblogs
from tallyho.streaming.sinks import read_batches, write_batch

from tests.streamkit import scratch


def _events(spark, seed, n=600, keys=("a", "b", "c", None)):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 14, 0, 0, 0)
    rows = []
    t = t0
    for i in range(n):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 7, 60, 600, 1799, 1800, 1801, 4000]))
        rows.append((rnd.choice(keys), t, i, f"/u{rnd.randint(0, 12)}"))
    rows += rows[:5]  # repeated rows
    return spark.createDataFrame(rows, "ip string, arrival_ts timestamp, seq bigint, url string")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_do_not_depend_on_panes_or_partitioning(spark, seed):
    ev = _events(spark, seed)
    base = _sorted(sessionize(ev, "ip", "arrival_ts", "seq", "url", "30 minutes", 10))
    for pane in ("1 second", "1 minute", "7 minutes", "30 minutes"):
        assert _sorted(sessionize(ev.repartition(5), "ip", "arrival_ts", "seq", "url",
                                  "30 minutes", 10, pane)) == base
    total = sum(r[3] for r in base)
    assert total == ev.count()


def test_session_lengths_sum_to_log_rows(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/access_log.parquet")
    sessions = weblogs.clickstream_sessions(logs)
    assert sessions.agg(F.sum("session_length")).first()[0] == logs.count()


def test_running_aggregates_match_a_plain_window(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.randint(0, 50), rnd.randint(0, 9)) for i in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, m bigint")
    got = running_aggregates(df, "k", sums=["v"], maxes=["m"], block_size=97)
    acc, best, want = 0, None, []
    for k, v, m in rows:
        acc += v
        best = m if best is None else max(best, m)
        want.append((k, acc, best))
    assert sorted((r.k, r.running_v, r.running_m) for r in got.collect()) == want


def test_replayed_batch_is_written_once(spark):
    root = scratch()
    first = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(first, f"{root}/out", 7)
    write_batch(spark.createDataFrame([(1,), (2,), (3,)], "x int"), f"{root}/out", 7)
    assert sorted(r.x for r in read_batches(spark, f"{root}/out").collect()) == [1, 2]


@pytest.mark.parametrize("name", ["unique_clients_per_hour", "status_counts_per_minute",
                                  "top_viewed_products", "session_duration_by_hour"])
def test_hour_and_day_buckets_are_utc_whatever_the_session_zone(spark, sf001, name):
    from tallyho.jobs import posts, weblogs as weblog_jobs

    job = getattr(weblog_jobs, name)
    utc = _sorted(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _sorted(job(spark, sf001))
        tags = _sorted(posts.top_hashtags_daily(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
    assert tags == _sorted(posts.top_hashtags_daily(spark, sf001))


def test_no_task_gathers_the_rows_of_a_busy_client(spark):
    """Half of all rows come from one client; what is left of it after the first tasks does not
    grow with its rows."""
    from tallyho.operators.sessions import session_totals

    rows = spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, "crawler").otherwise(F.concat(F.lit("c"), F.col("id") % 100)).alias("ip"),
        F.timestamp_micros(F.col("id") * 400_000).alias("arrival_ts"), F.col("id").alias("seq"), F.lit("/").alias("url"))
    sessions = session_totals(rows, "ip", "arrival_ts", "seq", "url")
    assert {r.ip: r.session_length for r in sessions.collect()}["crawler"] == 100_000
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    # rows are summed before they leave their task
    assert plan.rindex("partial_count") > plan.rindex("Exchange hashpartitioning")
