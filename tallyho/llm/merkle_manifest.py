"""Merkle trees over a dataset: one root that fixes every record, and a proof for each.

Records of a group, in the order of their key, are the leaves of a tree in which every three
nodes have a parent. The roots of the groups are the leaves of one more tree. A node is
labelled with the interval of leaf ranks below it, so its ancestors are the nodes whose
intervals contain its own, and its siblings are what is left of its parent's interval.

Levels are taken four at a time: nodes below one node four levels up share a bucket, so
building and proving take one shuffle of small groups for four levels, and no node, however
large its tree, has more than a bucket's rows to meet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch

FANOUT = 3
_LEVELS = 4  # of a bucket
_BUCKET = FANOUT ** _LEVELS
_STEP = "struct<level: int, before: string, after: string>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 (hex) over the fields as text, each with its length in bytes; null differs from
    every value."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digests(proof: Column) -> Column:
    """All siblings' digests of a proof in one text, from the leaf up, left to right."""
    return F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def _rank(scratch: Scratch, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest, item) with ``lo``, the place in the tree from 0, and
    ``height``, the levels of the tree above its leaves.

    Rows are sorted over many tasks; only the number of rows that each task has of a tree is
    added up in one place.
    """
    order = ["tree", F.col("key").asc_nulls_first(), "digest", "copy"]
    spread = scratch.store(
        leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order)
        .sortWithinPartitions(*order).select("tree", "digest", "item", F.monotonically_increasing_id().alias("at")))
    spread = spread.withColumn("run", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = spread.groupBy("tree", "run").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "run", "first", F.sum("n").over(tree).alias("leaves"),
        (F.sum("n").over(tree.orderBy("run")) - F.col("n")).alias("earlier"))
    height = sum((F.col("leaves") > F.lit(FANOUT ** k)).cast("int") for k in range(39))
    return spread.join(runs, ["tree", "run"]).select(
        "tree", "digest", "item", (F.col("at") - F.col("first") + F.col("earlier")).alias("lo"), height.alias("height"))


def _parent_of(below: Column, level: int, k: int) -> Callable[[Column], Column]:
    """The i-th node ``k`` levels above ``level`` in a bucket, from the digests one level below it."""
    width = FANOUT ** (level + k)

    def parent(i: Column) -> Column:
        children = F.slice(below, i * FANOUT + 1, F.lit(FANOUT))
        lo = F.col("bucket") * FANOUT ** (level + _LEVELS) + i * width
        return F.struct(F.lit(level + k - 1).alias("level"), lo.alias("lo"), (lo + width).alias("hi"),
                        children.alias("children"), F.sha2(F.concat_ws("", children), 256).alias("digest"))
    return parent


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """All nodes of the next four levels above ``nodes`` (tree, height, lo, digest; of one level).

    Returns tree, height, bucket, level (of the children), the interval lo to hi, the children's
    digests and the node's own.
    """
    grown = nodes.groupBy("tree", "height", F.expr(f"lo div {FANOUT ** level * _BUCKET}").alias("bucket")) \
        .agg(F.sort_array(F.collect_list(F.struct("lo", "digest"))).alias("below")) \
        .withColumn("above0", F.col("below.digest"))
    for k in range(1, _LEVELS + 1):
        below = f"above{k - 1}" + (".digest" if k > 1 else "")
        grown = grown.withColumn(f"above{k}", F.transform(
            F.sequence(F.lit(0), F.expr(f"(size({below}) - 1) div {FANOUT}")), _parent_of(F.col(below), level, k)))
    every = F.concat(*(F.col(f"above{k}") for k in range(1, _LEVELS + 1)))
    return grown.select("tree", "height", "bucket", F.inline(every)).where("level < height")


def _ancestors(nodes: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    """``nodes`` with ``proof``: a step for each of the parents (of one bucket's levels) whose
    interval contains the node, with the digests that its interval has before and after it."""
    child = (F.col("lo") - F.col("from")) / F.pow(F.lit(float(FANOUT)), "level")
    child = F.floor(child).cast("int")
    step = F.struct("level", F.concat_ws("", F.slice("children", F.lit(1), child)).alias("before"),
                    F.concat_ws("", F.slice("children", child + 2, F.lit(FANOUT))).alias("after"))
    nodes = nodes.withColumn("bucket", F.expr(f"lo div {FANOUT ** level * _BUCKET}"))
    parents = parents.select(F.col("tree").alias("t"), F.col("bucket").alias("b"), F.col("lo").alias("from"), "hi", "level", "children")
    inside = (F.col("tree") == F.col("t")) & (F.col("bucket") == F.col("b")) & (F.col("lo") >= F.col("from")) & (F.col("lo") < F.col("hi"))
    return nodes.join(parents, inside, "left").groupBy(*nodes.columns) \
        .agg(F.sort_array(F.collect_list(F.when(F.col("level").isNotNull(), step))).alias("proof"))


def _prove(scratch: Scratch, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tree, item, proof) of every leaf, and (tree, root) of every tree."""
    ranked = scratch.store(_rank(scratch, leaves))
    tallest = ranked.agg(F.max("height")).first()[0] or 0
    roots = ranked.where("height = 0").select("tree", F.col("digest").alias("root"))
    buckets, nodes = [], ranked
    for level in range(0, tallest, _LEVELS):
        buckets.append(scratch.store(_parents(nodes.where(F.col("height") > level), level)))
        roots = roots.union(buckets[-1].where("level = height - 1").select("tree", "digest"))
        nodes = buckets[-1].where(F.col("level") == level + _LEVELS - 1)
    above = None
    for i in reversed(range(len(buckets))):
        nodes = ranked.drop("digest", "height") if i == 0 else \
            buckets[i - 1].where((F.col("level") == i * _LEVELS - 1) & (F.col("height") > i * _LEVELS)).select("tree", "lo")
        proven = _ancestors(nodes, buckets[i], i * _LEVELS)
        if above is not None:
            higher = above.select("tree", F.expr(f"lo div {FANOUT ** (i * _LEVELS) * _BUCKET}").alias("bucket"), F.col("proof").alias("rest"))
            proven = proven.join(higher, ["tree", "bucket"], "left") \
                .withColumn("proof", F.concat("proof", F.coalesce("rest", F.array().cast(f"array<{_STEP}>"))))
        above = proven
    if above is None:
        above = ranked.withColumn("proof", F.array().cast(f"array<{_STEP}>"))
    return above.select("tree", "item", "proof"), roots


def manifest(records: DataFrame, fields: Sequence[str], group_col: str, key_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Leaf, group root, root and proof of every record.

    ``fields`` are the columns that a leaf fixes, in that order. Groups stand in the order of
    their names (null first, by bytes), the records of a group in the order of ``key_col`` (null
    first; equal keys by digest, and rows that are equal in all fields in any order). Returns
    ``key_col``, the columns ``keep``, leaf, subroot, root, and proof, an array with a step for
    each level from the leaf to the root; :func:`folded_root` retraces it. Every row of
    ``records`` gives one row, a repeated one too; an empty table gives none.
    """
    scratch = Scratch(records.sparkSession, "manifest")
    leaf = record_digest(*(F.col(c) for c in fields))
    leaves = records.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                            F.col(key_col).alias("key"), leaf.alias("digest"),
                            F.struct(*(F.col(c) for c in dict.fromkeys([key_col, *keep]))).alias("row"))
    proofs, subroots = _prove(scratch, leaves.select("tree", "key", "digest", F.struct("digest", "row").alias("item")))
    subroots = scratch.store(subroots)
    of_groups, roots = _prove(scratch, subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.struct("tree", "root").alias("item")))
    groups = of_groups.join(roots, "tree").select("item.tree", F.col("item.root").alias("subroot"), "root", F.col("proof").alias("rest"))
    return proofs.join(groups, "tree").select(
        "item.row.*", F.col("item.digest").alias("leaf"), "subroot", "root", F.concat("proof", "rest").alias("proof"))
