"""Deal records into shards of nearly equal size by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch

SAMPLES = 32  # drawn for each range, so that a range seldom holds twice its share
RANGE_ROWS = 1_000_000


def _range_of(key: Column, splitters: Column, n: int) -> Column:
    """How many of the ``n`` ordered splitters are at most ``key``, by halving steps."""
    steps = [1 << i for i in reversed(range(n.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= n) & (F.get(splitters, at + step - 1) <= key), at + step).otherwise(at))


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 8) -> DataFrame:
    """Assign every row to one of ``shards`` shards so that shard sizes differ by about one row.

    A row's size is the UTF-8 bytes of its text (null: 0) plus ``overhead``. Returns doc_id,
    size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard, in order of the
    id). Shards follow the order of the ids, nulls first. Rows that repeat are dealt one by
    one, so a common id may span shards. An empty table gives an empty result.

    Texts are read once, for a narrow table of sizes. Keys drawn from it in proportion to
    size give the splitters. Rows fall into the ranges between them; a range that still has
    too many rows, as when one id repeats, is cut into parts by row number. Running sizes are
    taken inside each part, on top of the totals of the parts before it.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = scratch.store(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("row_id")))
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(4 * shards, -(-rows // RANGE_ROWS))
    # a row is drawn once for each whole sample that its size is worth, and by chance for the rest
    worth = F.col("size") * (ranges * SAMPLES / max(total, 1))
    chance = F.pmod(F.xxhash64("row_id"), F.lit(1 << 30)) / (1 << 30)
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    drawn = sized.withColumn("times", F.floor(worth + chance).cast("int")).where("times > 0") \
        .select(F.explode(F.array_repeat(key, F.col("times"))).alias("key"))
    sample = [r["key"] for r in drawn.sort("key").collect()]  # about ranges * SAMPLES values
    splitters = sorted({sample[i] for i in range(SAMPLES, len(sample), SAMPLES)})
    bounds = F.array(*map(F.lit, splitters)) if splitters else F.array(F.lit(0))
    ranged = scratch.store(sized.withColumn("range", _range_of(key, bounds, len(splitters))))

    # these tables have a row for each range or part, about one per RANGE_ROWS / 2 rows
    parts = ranged.groupBy("range").agg(F.count("*").alias("n")) \
        .select("range", F.ceil(F.col("n") / F.lit(max(2 * rows // ranges, 1))).alias("parts"))
    dealt = ranged.join(F.broadcast(parts), "range") \
        .withColumn("part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("row_id"), "parts")).otherwise(F.lit(0).cast("long")))
    totals = dealt.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("doc_id", "row_id")
    # a row belongs to the shard in which its middle byte lies
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = scratch.store(dealt.join(F.broadcast(offsets), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    scratch.drop(sized, ranged)
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
