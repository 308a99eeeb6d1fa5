"""Hadoop SequenceFiles with a ``LongWritable`` key and a ``Text`` value.

Writing goes through Hadoop's ``SequenceFileAsBinaryOutputFormat``: each task serialises
its (key, value) pairs in the Writable wire format (an 8-byte big-endian long; a
variable-length size followed by UTF-8 bytes) and the output format appends them raw
under a header that declares ``LongWritable`` and ``Text``. The files are ordinary
SequenceFiles that any Hadoop reader opens with those classes.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession

LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
_RAW_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"


def _vint(i: int) -> bytes:
    """Hadoop ``WritableUtils.writeVLong`` encoding."""
    if -112 <= i <= 127:
        return struct.pack(">b", i)
    length = -112
    if i < 0:
        i ^= -1
        length = -120
    tmp = i
    while tmp != 0:
        tmp >>= 8
        length -= 1
    out = bytearray(struct.pack(">b", length))
    size = -(length + 120) if length < -120 else -(length + 112)
    for idx in range(size, 0, -1):
        out.append((i >> ((idx - 1) * 8)) & 0xFF)
    return bytes(out)


def _wire(pairs):
    for key, value in pairs:
        data = value.encode("utf-8")
        yield bytearray(struct.pack(">q", key)), bytearray(_vint(len(data)) + data)


def write_long_text_sequence(pairs: DataFrame, path: str, key_col: str = "key",
                             value_col: str = "value") -> None:
    """Write (bigint key, string value) rows as SequenceFile<LongWritable, Text>.
    NULL keys or values are not representable and raise."""
    conf = {
        "mapreduce.output.seqbinaryoutputformat.key.class": LONG_WRITABLE,
        "mapreduce.output.seqbinaryoutputformat.value.class": TEXT,
        "mapreduce.output.fileoutputformat.outputdir": path,
    }
    rdd = pairs.select(key_col, value_col).rdd.map(tuple).mapPartitions(_wire)
    rdd.saveAsNewAPIHadoopFile(path, _RAW_FORMAT, keyClass=BYTES_WRITABLE,
                               valueClass=BYTES_WRITABLE, conf=conf)


def read_long_text_sequence(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFile<LongWritable, Text> files as ``key bigint, value string``."""
    rdd = spark.sparkContext.sequenceFile(path, LONG_WRITABLE, TEXT)
    return spark.createDataFrame(rdd, "key bigint, value string")
