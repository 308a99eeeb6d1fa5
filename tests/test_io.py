"""Delimited loading with rejects, SequenceFile round trips and partitioned JDBC reads."""

import os
import tempfile
import uuid

import pytest
from tallyho.sources.sequence import read_long_text_sequence, write_long_text_sequence


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_sequence_file_round_trip_with_long_keys_and_unicode(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="seq-"), "out")
    rows = [(1, "a,b"), (2**40, "café \U0001F600"), (-7, ""), (3, "x" * 300)]
    df = spark.createDataFrame(rows, "key bigint, value string").repartition(2)
    write_long_text_sequence(df, path)
    back = read_long_text_sequence(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    raw = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable",
                                          "org.apache.hadoop.io.Text").collect()
    assert sorted(raw) == sorted(rows)


def test_decimals_with_too_many_places_are_rejected(spark):
    from pyspark.sql.types import DecimalType, StructField, StructType

    from tallyho.sources.delimited import parse_delimited

    lines = spark.createDataFrame([(v,) for v in ("9.999", "9.99", "9.9900", "-1", "12345678901.00", "x", "")], "value string")
    rows = parse_delimited(lines, StructType([StructField("price", DecimalType(12, 2))])).collect()
    assert [r.value for r in rows if r.reject_reason is None] == ["9.99", "9.9900", "-1"]
    assert [str(r.price) for r in rows if r.price is not None] == ["9.99", "9.99", "-1.00"]
