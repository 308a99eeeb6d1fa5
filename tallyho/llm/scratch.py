"""Intermediate tables in the folder that all executors share.

Tables written here survive the loss of any executor and cut the plan that made them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyho.session import checkpoint_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of its own under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._made = 0
        self._tables: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table. Its shuffle files go as soon as it is written."""
        path = f"{self.root}/{self._made}"
        self._made += 1
        before = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        out._scratch_path = path
        self._tables.append(out)
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and that no later result reads."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table._scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all(self) -> None:
        """:meth:`drop` every table that this object wrote."""
        self.drop(*self._tables)
