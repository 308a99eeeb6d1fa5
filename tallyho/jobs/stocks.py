"""Stock-quote jobs over the ``stock_lines`` feed table."""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.plans import stocks
from tallyho.session import checkpoint_root
from tallyho.sources.history import HistoryTable
from tallyho.sources.tables import read_table

MERGES_AT_ONCE = 8  # small files keep few cores busy


def _quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.load_stock_quotes(read_table(spark, source_dir, "stock_lines"))


def load_stock_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quotes(spark, source_dir)


def stock_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.stock_line_rejects(read_table(spark, source_dir, "stock_lines"))


def top_stocks_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.top_stocks(_quotes(spark, source_dir), "day", 5)


def top_stocks_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.top_stocks(_quotes(spark, source_dir), "month", 5)


def stock_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.stock_monthly_volume(_quotes(spark, source_dir))


def restated_stock_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.restated_stock_days(_quotes(spark, source_dir))


def stock_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return stocks.stock_daily_returns(_quotes(spark, source_dir))


def merge_feed(history: HistoryTable, lines: DataFrame) -> None:
    """Merge each file of the feed into ``history``; those merged before are passed over."""
    spark = lines.sparkSession
    feed = f"{checkpoint_root(spark)}/stock_feed/{uuid.uuid4().hex}"
    # a folder for each file, so that a merge reads no other file's lines
    lines.withColumn("file", F.md5("source_file")).hint("rebalance", "file").write.partitionBy("file").parquet(feed)

    def merge(name: str) -> bool:
        folder = f"{feed}/file={hashlib.md5(name.encode()).hexdigest()}"
        return stocks.merge_quote_file(history, spark.read.schema(lines.schema).parquet(folder), name)

    names = [row["source_file"] for row in lines.select("source_file").distinct().toLocalIterator()]
    with ThreadPoolExecutor(MERGES_AT_ONCE) as pool:
        list(pool.map(merge, names))


def stock_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed file by file into a new history; returns the table after the last one."""
    history = stocks.price_history(spark, f"{checkpoint_root(spark)}/stock_price_history/{uuid.uuid4().hex}")
    merge_feed(history, read_table(spark, source_dir, "stock_lines"))
    current = history.current()
    return spark.createDataFrame([], PRICE_COLUMNS) if current is None else current


PRICE_COLUMNS = ("ticker string, trade_date date, line_id long, open double, high double, low double, "
                 "close double, volume long")
