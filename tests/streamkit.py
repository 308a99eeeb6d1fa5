"""Helpers for streaming tests: small made-up log lines and posts landed as files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyho.streaming.sources import LOG_LINE_SCHEMA

BASE = dt.datetime(2026, 3, 14, 12, 0, 0)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallyho-stream-")


def log_line(ip: str | None, ts: dt.datetime, url: str, status: int = 200,
             agent: str = "Mozilla/5.0 (X11)") -> str:
    # made-up access-log line for the tests
    host = ip if ip is not None else ""
    return (f'{host} - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {status} 120 '
            f'"-" "{agent}"')


def land_parquet(spark: SparkSession, rows: list[tuple], schema, folder: str,
                 files: int) -> list[str]:
    """Write ``rows`` (in order) as ``files`` parquet files, one folder each, oldest first;
    returns the file folders. Each chunk lands in ``folder`` as its own file."""
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-len(rows) // files))
    paths = []
    for i in range(files):
        chunk = rows[i * step:(i + 1) * step]
        df = spark.createDataFrame(chunk, schema).coalesce(1)
        tmp = f"{folder}/../_tmp_{os.path.basename(folder)}_{i}"
        df.write.mode("overwrite").parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.replace(f"{tmp}/{name}", f"{folder}/part-{i:04d}.parquet")
        paths.append(f"{folder}/part-{i:04d}.parquet")
    return paths


def log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def run_available(query_factory, restarts: int = 1):
    """Run a query to the end of the available files, stopping and restarting it."""
    for _ in range(restarts + 1):
        q = query_factory()
        q.processAllAvailable()
        q.stop()
