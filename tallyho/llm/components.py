"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them and itself.

    ``large`` moves the larger neighbours, otherwise the smaller ones and the node itself
    move. Both keep the components as they are; in turn they leave one star for each.
    """
    if large:
        both = edges.union(edges.select("b", "a")).toDF("node", "peer")
    else:
        both = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer"))
    # a minimum per node and a join, not a window: Spark splits a node with many edges
    low = both.groupBy("node").agg(F.min("peer").alias("low")) \
        .withColumn("low", F.least("low", "node"))
    tied = both.join(low, "node")
    if large:
        out = tied.where("peer > node").select(F.col("peer").alias("a"), F.col("low").alias("b"))
    else:
        out = tied.select(F.col("peer").alias("a"), F.col("low").alias("b")) \
            .union(low.select("node", "low"))
    return out.where("a <> b").distinct()


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node of the component of each node, as (node, component).

    ``edges`` has two long columns; repeats and loops do no harm, and edges with a null end
    are ignored. Nodes whose only edges are loops, like nodes without edges, are not
    returned: each is a component of its own. Large-star and small-star steps alternate
    until nothing changes, about log(longest path) times; every step is a group-by and a
    join on the edges, which shrink to one per node.
    """
    edges = scratch.store(edges.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        stars = scratch.store(_star(_star(edges, large=True), large=False))
        scratch.drop(edges)
        edges = stars
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
