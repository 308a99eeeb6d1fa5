"""A table with one current row per key, brought up to date source by source.

Merging a source stores its newest row of each key, under the source's name and with a mark once
it is whole. The current row of a key is the newest of these. So a merge costs as much as its
source, however long the history is; sources may be merged at the same time; and a merge that
stops half-way changes nothing and can simply run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.streaming.sinks import batch_path, whole_batches, write_batch


class HistoryTable:
    """The table under ``path``. Of rows with equal ``keys``, the one with the greatest
    ``version_col`` counts."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], version_col: str) -> None:
        self.spark, self.path, self.keys, self.version_col = spark, path.rstrip("/"), list(keys), version_col

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), self.version_col).alias("row")).select("row.*")

    def merge(self, rows: DataFrame, source: str) -> bool:
        """Take in the rows of ``source``; False if a source of this name was merged before."""
        number = int(hashlib.sha256(source.encode()).hexdigest()[:15], 16)
        if whole_batches(self.spark, self.path, number):
            return False
        write_batch(self._newest(rows), self.path, number)
        return True

    def current(self) -> DataFrame | None:
        """The current rows; None before the first merge."""
        merged = whole_batches(self.spark, self.path)
        if not merged:
            return None
        return self._newest(self.spark.read.option("basePath", self.path)
                            .parquet(*(batch_path(self.path, number) for number in merged)).drop("batch_id"))
