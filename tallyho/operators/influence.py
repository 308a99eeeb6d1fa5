"""Influence in a graph of links: the chance to find a random reader at each node.

The reader follows a random link with probability ``follow`` and else, or where there is no
link, goes on at any node. Each round sends every node's influence along its links; sums are
taken per task before the shuffle, so a node that a third of all others link to is no heavier
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import stored


def link_influence(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``node, linked_by, influence`` for every distinct ``node`` of ``nodes``.

    ``links`` (source, target) may repeat; links from a node to itself or with an end that is no
    node don't count. Rounds go on until no influence can be off by more than ``tolerance`` of
    itself: the remaining error is at most ``follow / (1 - follow)`` times the last change,
    summed over all nodes, and no node has less than ``(1 - follow) / nodes``.
    """
    nodes = nodes.select("node").where("node is not null").distinct()
    links = stored(links.select("source", "target").where("source <> target")
                   .join(nodes.withColumnRenamed("node", "target"), "target", "left_semi")
                   .join(nodes.withColumnRenamed("node", "source"), "source", "left_semi").distinct())
    fan_out = links.groupBy(F.col("source").alias("node")).agg(F.count("*").alias("links"))
    fan_in = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("linked_by"))
    nodes = stored(nodes.join(fan_out, "node", "left").join(fan_in, "node", "left")
                   .select("node", "links", F.coalesce("linked_by", F.lit(0)).alias("linked_by")))
    count = nodes.count()
    if not count:
        return nodes.select("node", "linked_by", F.lit(0.0).alias("influence"))
    least = (1 - follow) / count
    ranks = nodes.withColumn("influence", F.lit(1.0 / count)).withColumn("previous", F.lit(2.0))
    while True:
        change, idle = ranks.agg(F.sum(F.abs(F.col("influence") - F.col("previous"))),
                                 F.sum(F.when(F.col("links").isNull(), F.col("influence")))).first()
        if change * follow / (1 - follow) <= tolerance * least:
            break
        part = ranks.select(F.col("node").alias("source"), (F.col("influence") / F.col("links")).alias("part"))
        # both sides are shuffled: a broadcast would pass through the driver again in every round
        received = links.join(part.hint("merge"), "source").groupBy(F.col("target").alias("node")).agg(F.sum("part").alias("received"))
        ranks = stored(ranks.join(received.hint("merge"), "node", "left").select(
            "node", "links", "linked_by", F.col("influence").alias("previous"),
            (least + follow * (F.coalesce("received", F.lit(0.0)) + (idle or 0.0) / count)).alias("influence")))
    return ranks.select("node", "linked_by", "influence")
