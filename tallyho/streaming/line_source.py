"""A user-written, partitioned and replayable streaming source of text lines.

The source serves the rows of a parquet table of lines (``line_id bigint, value string``,
ids rising in delivery order) by ``line_id`` range. An offset is the largest id already
delivered; each micro-batch covers the ids in ``(start, end]`` that have arrived, split
into id ranges that the executors read in parallel. Because a batch is defined only by its
offsets, Spark can replay it after a failure and gets the same rows.

Options: ``path``; ``numPartitions``, the ranges in a batch (4); ``linesPerPartition``, about
the most lines in a range (1,000,000), so that larger batches get more ranges; ``upTo``, the
highest id that this run delivers (default: all that is there). A later run with the same checkpoint and a
higher ``upTo`` goes on from there.

Usage::

    register_line_source(spark)
    spark.readStream.format("tallyho_lines").option("path", table).load()
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

SOURCE_NAME = "tallyho_lines"
_BEFORE_FIRST = -(1 << 63)


class LineRange(InputPartition):
    def __init__(self, low: int, high: int):
        self.low = low
        self.high = high


def _dataset(path: str):
    import pyarrow.dataset as ds
    return ds.dataset(path, format="parquet")


def _row_groups(path: str) -> list[tuple[int, int, int]]:
    """Smallest id, largest id and number of lines of each part of the table, from parquet
    row-group statistics (no data is read where a file has them)."""
    import pyarrow.compute as pc
    found = []
    for fragment in _dataset(path).get_fragments():
        meta = fragment.metadata
        col = meta.schema.to_arrow_schema().get_field_index("line_id")
        groups = [meta.row_group(i) for i in range(meta.num_row_groups)]
        stats = [g.column(col).statistics for g in groups]
        if all(s is not None and s.has_min_max for s in stats):
            found += [(int(s.min), int(s.max), g.num_rows) for s, g in zip(stats, groups)]
        else:
            ends = pc.min_max(fragment.to_table(columns=["line_id"]).column("line_id")).as_py()
            if ends["min"] is not None:
                found.append((int(ends["min"]), int(ends["max"]), meta.num_rows))
    return found


def _read_range(path: str, low: int, high: int):
    """The record batches with ids in ``(low, high]``, one at a time."""
    import pyarrow.dataset as ds
    yield from _dataset(path).to_batches(
        columns=["line_id", "value"],
        filter=(ds.field("line_id") > low) & (ds.field("line_id") <= high))


class _Lines:
    def __init__(self, options):
        self.path = options["path"]
        self.parts = int(options.get("numPartitions", "4"))
        self.most = int(options.get("linesPerPartition", "1000000"))
        self.up_to = options.get("upTo")

    def last(self) -> int:
        """The highest id to deliver now."""
        if self.up_to is not None:
            return int(self.up_to)
        return max((high for _, high, _ in _row_groups(self.path)), default=_BEFORE_FIRST)

    def split(self, low: int, high: int) -> list[LineRange]:
        """Ranges that cover the lines with ids in ``(low, high]``. Their number follows from
        the number of lines, however far apart the ids are."""
        runs: list[list] = []  # (from, to] of ids that lie together, and about how many lines
        for first, last, lines in sorted(_row_groups(self.path)):
            start, end = max(first - 1, low), min(last, high)
            if start >= end:
                continue
            lines *= (end - start) / (last - first + 1)
            if runs and start < runs[-1][1]:
                runs[-1][1:] = max(end, runs[-1][1]), runs[-1][2] + lines
            else:
                runs.append([start, end, lines])
        size = min(self.most, sum(lines for *_, lines in runs) / self.parts)
        ranges: list[LineRange] = []
        room = 0.0  # for lines in the last range
        for start, end, lines in runs:
            if lines <= room:
                ranges[-1].high = end
                room -= lines
                continue
            step = -(-(end - start) // max(1, math.ceil(lines / size - 1e-9)))
            ranges += [LineRange(at, min(at + step, end)) for at in range(start, end, step)]
            room = size - lines if lines < size else 0.0
        return ranges

    def read(self, partition: LineRange) -> Iterator:
        return _read_range(self.path, partition.low, partition.high)


class _StreamReader(_Lines, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"line_id": _BEFORE_FIRST}

    def latestOffset(self) -> dict:
        return {"line_id": self.last()}

    def partitions(self, start: dict, end: dict):
        return self.split(int(start["line_id"]), int(end["line_id"]))

    def commit(self, end: dict) -> None:
        """Lines stay in the table, so nothing is released on commit."""


class _BatchReader(_Lines, DataSourceReader):
    def partitions(self):
        return self.split(_BEFORE_FIRST, self.last()) or [LineRange(0, 0)]


class LineSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "line_id bigint, value string"

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register_line_source(spark: SparkSession) -> None:
    spark.dataSource.register(LineSource)
