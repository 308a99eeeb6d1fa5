"""Recommendations from who bought what, by matrix factorisation.

Customers and products get a short vector each (alternating least squares on implicit feedback).
The best products of a customer are then searched in blocks: a block's vectors go to all tasks,
which keep a few candidates for each customer, so no table of all pairs is ever made. A score is
at most the product of both vectors' lengths, so a search takes the longest vectors first and ends
where no later one can be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.ranking import top_k
from tallyho.session import stored

PRODUCT_BLOCK = 50_000
_CUSTOMERS = 512  # that meet a block at once
_PRODUCTS = 1024  # that they meet in one step
_ROUNDING = 1.0001  # scores are sums of 32-bit floats
_NUMBER_GROUPS = 1000


def _best_of_block(products: np.ndarray, vectors: np.ndarray, k: int, step: int = _PRODUCTS):
    """For batches of (customer, bought, vector) the ``k`` best products not bought."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    products, vectors, lengths = products[order], vectors[order], lengths[order]
    by_id = np.argsort(products)

    def best(own: np.ndarray, row: np.ndarray, at: np.ndarray):
        """``row, at, score`` of the best; the given pairs of ``row`` and ``at`` are left out."""
        own_lengths = np.linalg.norm(own, axis=1)
        top = np.full((len(own), k), -np.inf, np.float32)  # the k best scores so far, the least one first
        open_rows, found = np.arange(len(own)), []
        for start in range(0, len(products), step):
            open_rows = open_rows[own_lengths[open_rows] * lengths[start] * _ROUNDING >= top[open_rows, 0]]
            if not len(open_rows):
                break
            scores = own[open_rows] @ vectors[start:start + step].T
            place = np.full(len(own), -1)
            place[open_rows] = np.arange(len(open_rows))
            out = (at >= start) & (at < start + step) & (place[row] >= 0)
            scores[place[row[out]], at[out] - start] = -np.inf
            both = np.partition(np.hstack([top[open_rows], scores]), -k, axis=1)
            top[open_rows] = both[:, -k:]
            r, c = np.nonzero((scores >= top[open_rows, :1]) & (scores > -np.inf))
            found.append((open_rows[r], start + c, scores[r, c]))
        row, at, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((products[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[first], at[first], score[first]

    def search(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _CUSTOMERS):
                part = batch.slice(start, _CUSTOMERS)
                own = part.column(2).flatten().to_numpy().reshape(part.num_rows, -1)
                bought = part.column(1)
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(bought).to_numpy())
                bought = bought.flatten().to_numpy()
                at = by_id[np.minimum(np.searchsorted(products, bought, sorter=by_id), len(products) - 1)]
                here = products[at] == bought
                row, at, score = best(own, row[here], at[here])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(products[at]), pa.array(score.astype(float))],
                    ["customer", "product", "score"])
    return search


def _numbered(pairs: DataFrame, column: str) -> DataFrame:
    """``pairs`` with a 32-bit number for each id in ``column``: the id itself where all of them fit."""
    name = f"{column}_number"
    low, high = pairs.agg(F.min(column), F.max(column)).first()
    if -(1 << 31) <= low and high < 1 << 31:
        return pairs.withColumn(name, F.col(column).cast("int"))
    group = F.pmod(F.xxhash64(column), F.lit(_NUMBER_GROUPS))
    ids = pairs.select(column).distinct().withColumn("group", group)
    place = F.row_number().over(Window.partitionBy("group").orderBy(column)) - 1
    return pairs.join(ids.select(column, (place * _NUMBER_GROUPS + F.col("group")).cast("int").alias(name)), column)


def recommend(purchases: DataFrame, k: int = 10, rank: int = 8, regularisation: float = 1.0, rounds: int = 8, seed: int = 1) -> DataFrame:
    """``customer, rank, product, score``: for everyone in ``purchases`` (customer, product) the
    ``k`` products that suit them best among those that others bought and they didn't.

    Repeated purchases count once, rows with a null not at all. Customers get fewer rows where
    fewer products are left.
    """
    pairs = stored(purchases.select("customer", "product").where("customer is not null and product is not null").distinct())
    if pairs.isEmpty():
        return pairs.select("customer", F.lit(1).alias("rank"), "product", F.lit(0.0).alias("score"))
    pairs = stored(_numbered(_numbered(pairs, "customer"), "product"))
    model = ALS(userCol="customer_number", itemCol="product_number", ratingCol="bought", implicitPrefs=True, rank=rank,
                regParam=regularisation, maxIter=rounds, seed=seed).fit(pairs.withColumn("bought", F.lit(1.0)))
    tasks = 3 * pairs.sparkSession.sparkContext.defaultParallelism  # the search takes long for few bytes
    customers = stored(pairs.groupBy("customer").agg(F.collect_list(F.col("product").cast("long")).alias("bought"),
                                                     F.min("customer_number").alias("id"))
                       .join(model.userFactors, "id")
                       .select(F.col("customer").cast("long").alias("customer"), "bought", "features").repartition(tasks, "customer"))
    products = stored(pairs.select(F.col("product_number").alias("id"), F.col("product").cast("long").alias("product")).distinct()
                      .join(model.itemFactors, "id").select(F.col("product").alias("id"), "features"))
    blocks = -(-products.count() // PRODUCT_BLOCK)
    found = None
    for block in range(blocks):
        table = products.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().sort_by("id").combine_chunks()
        if not table.num_rows:
            continue
        vectors = table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        best = customers.mapInArrow(_best_of_block(table["id"].to_numpy(), vectors, k), "customer long, product long, score double")
        found = best if found is None else found.union(best)
    return top_k(found, ["customer"], [F.desc("score"), F.asc("product")], k).select("customer", "rank", "product", "score")
