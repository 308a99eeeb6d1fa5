"""Positional delimited text loading with a reject folder.

Lines are split at every delimiter (no header, no quoting) and each field is converted
to its column type by position. A line is rejected when it has the wrong number of
fields or any field fails to convert (an empty field fails too). Valid lines become
typed rows; rejected lines keep their text for inspection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType


def _escape(sep: str) -> str:
    return re.escape(sep)


def _converted(text: Column, kind: DataType) -> Column:
    """``text`` as ``kind``, or NULL where it does not fit. A decimal with more places than its
    column keeps does not fit either, unless these are zeros."""
    value = text.try_cast(kind)
    if isinstance(kind, DecimalType):
        exact = text.try_cast(DecimalType(38, 38 - (kind.precision - kind.scale)))
        return F.when(value == exact, value)
    return value


def parse_delimited(lines: DataFrame, schema: StructType, sep: str = ",",
                    value_col: str = "value") -> DataFrame:
    """``lines`` plus the typed columns of ``schema`` and ``reject_reason`` (NULL when
    the line is valid; typed columns are NULL for rejected lines)."""
    fields = F.split(F.col(value_col), _escape(sep), -1)
    n = len(schema.fields)
    typed = [_converted(F.get(fields, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    tmp = lines.select("*", F.size(fields).alias("_n"), *typed)
    bad_field = None
    for f in schema.fields:
        miss = F.col(f.name).isNull()
        bad_field = miss if bad_field is None else (bad_field | miss)
    reason = (F.when(F.col("_n") != n, F.lit("wrong field count"))
              .when(bad_field, F.lit("field does not convert")))
    out = tmp.withColumn("reject_reason", reason)
    for f in schema.fields:
        out = out.withColumn(f.name, F.when(F.col("reject_reason").isNull(), F.col(f.name)))
    return out.drop("_n")


def load_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ","
                   ) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of the delimited text under ``path``."""
    parsed = parse_delimited(spark.read.text(path), schema, sep)
    good = parsed.where(F.col("reject_reason").isNull()).select(*schema.fieldNames())
    bad = parsed.where(F.col("reject_reason").isNotNull()).select(
        F.col("value").alias("line"), "reject_reason")
    return good, bad


class RejectedLinesError(RuntimeError):
    """Raised when a load set aside lines and the caller asked to fail on rejects."""


def write_rejects(bad: DataFrame, reject_path: str, on_reject: str = "report") -> int:
    """Write rejected lines (text and reason) to ``reject_path`` (which must not exist)
    and count them.

    ``on_reject``: ``report`` returns the count; ``fail`` raises when it is not zero.
    """
    bad.write.json(reject_path)
    n = bad.sparkSession.read.schema("line string, reject_reason string").json(reject_path).count()
    if n and on_reject == "fail":
        raise RejectedLinesError(f"{n} lines rejected; see {reject_path}")
    return n


def delimited_line(columns, sep: str = ","):
    """The columns joined by ``sep``, NULLs as empty fields, no quoting; decimals keep
    their scale (e.g. ``5.00``)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def to_delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` line per row: all columns in order (see :func:`delimited_line`)."""
    return df.select(delimited_line(df.columns, sep).alias("value"))
