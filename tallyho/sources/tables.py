"""Parquet table access by name under a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name``: ``<source_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def table_exists(source_dir: str, name: str) -> bool:
    return os.path.exists(table_path(source_dir, name))
