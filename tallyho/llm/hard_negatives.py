"""Hard negatives for contrastive training, by exact inner products.

Vectors hold whole numbers. Their products are taken modulo several small primes, as float32
matrix products whose sums stay below 2**24 and so are exact, and put together again by the
Chinese remainder theorem. A score thus never depends on the order of a sum, and equal
vectors tie exactly.

The anchors are taken in blocks of bounded size. Each block visits all vectors where they are
read; a task hands on only its best few partners for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch

ANCHOR_BLOCK = 8192
_TILE = 1024  # vectors that meet the anchors at once
_NONE = np.iinfo(np.int64).min


class Residues:
    """A matrix of whole numbers, and its remainders modulo small primes."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.numbers = numbers
        self.most = int(np.abs(numbers).max(initial=0))
        self._modulo: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        """Remainders from -prime/2 to prime/2."""
        if prime not in self._modulo:
            self._modulo[prime] = ((self.numbers + prime // 2) % prime - prime // 2).astype(np.float32)
        return self._modulo[prime]


def _primes_below(limit: int) -> Iterator[int]:
    for n in range(limit, 2, -1):
        if all(n % k for k in range(2, isqrt(n) + 1)):
            yield n


def exact_products(left: Residues, right: Residues) -> np.ndarray:
    """Inner products of all rows of ``left`` with all rows of ``right``, as exact integers."""
    width = max(left.numbers.shape[1], 1)
    most = width * left.most * right.most
    if most >= 1 << 50:
        raise ValueError("inner products must stay below 2**50")
    value, modulus = np.zeros((len(left.numbers), len(right.numbers)), np.int64), 1
    for prime in _primes_below(2 * isqrt((1 << 24) // width)):
        if modulus > 2 * most:
            break
        product = (left.modulo(prime) @ right.modulo(prime).T).astype(np.int64)
        value += (product - value) % prime * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    if modulus <= 2 * most:
        raise ValueError("vectors are too long for float32 sums")
    value[value > modulus // 2] -= modulus
    return value


class _Best:
    """For each of several lists its ``k`` partners with the highest scores, ties by smaller id."""

    def __init__(self, lists: int, k: int) -> None:
        self.scores = np.full((lists, k), _NONE)
        self.ids = np.zeros((lists, k), np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """``ids`` must ascend; there are at most ``_TILE``."""
        k = min(self.scores.shape[1], len(ids))
        place = np.where(allowed, scores * _TILE - np.arange(len(ids)), _NONE)
        at = np.argpartition(place, len(ids) - k, axis=1)[:, len(ids) - k:]
        found = np.where(np.take_along_axis(allowed, at, 1), np.take_along_axis(scores, at, 1), _NONE)
        scores, ids = np.concatenate([self.scores, found], axis=1), np.concatenate([self.ids, ids[at]], axis=1)
        order = np.lexsort((ids, ~scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self, lists: dict[str, np.ndarray]) -> pa.RecordBatch:
        row, at = np.nonzero(self.scores != _NONE)
        columns = {name: values[row] for name, values in lists.items()} | {"id": self.ids[row, at], "score": self.scores[row, at]}
        return pa.RecordBatch.from_pydict(columns)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; short ones end in zeros, long ones keep ``width`` numbers."""
    bounds = vectors.offsets.to_numpy().astype(np.int64)
    values = vectors.values.to_numpy(zero_copy_only=False)
    length = np.diff(bounds)
    row = np.repeat(np.arange(len(vectors)), length)
    at = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], length)
    out = np.zeros((len(vectors), width), np.int64)
    out[row[at < width], at[at < width]] = values[bounds[0]:bounds[-1]][at < width]
    return out


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, Residues]]:
    """(ids, labels, vectors) of the batches' rows, by ascending id within each tile."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TILE):
            part = batch.slice(start, _TILE)
            ids = part.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], part.column(1).to_numpy()[order], Residues(_matrix(part.column(2), width)[order])


def _best_positives(ids: np.ndarray, labels: np.ndarray, vectors: Residues, k: int):
    def search(batches):
        best = _Best(len(ids), k)
        for other, label, tile in _tiles(batches, vectors.numbers.shape[1]):
            allowed = (labels[:, None] == label) & (ids[:, None] != other)
            best.add(exact_products(vectors, tile), allowed, other)
        yield best.rows({"anchor": np.arange(len(ids))})
    return search


def _best_negatives(labels: np.ndarray, vectors: Residues, pair: dict[str, np.ndarray], k: int, lowest: int, highest: int):
    def search(batches):
        anchor, score = pair["anchor"], pair["score"][:, None]
        # pairs are taken a part at a time, as an anchor has several
        parts = [slice(i, i + 4096) for i in range(0, len(anchor), 4096)]
        held = [_Best(len(anchor[p]), k) for p in parts]
        for other, label, tile in _tiles(batches, vectors.numbers.shape[1]):
            scores, differs = exact_products(vectors, tile), labels[:, None] != label
            for part, best in zip(parts, held, strict=True):
                own = scores[anchor[part]]
                allowed = differs[anchor[part]] & (100 * own >= lowest * score[part]) & (100 * own <= highest * score[part])
                best.add(own, allowed, other)
        for part, best in zip(parts, held, strict=True):
            yield best.rows({name: values[part] for name, values in pair.items() if name != "score"})
    return search


def _first(found: DataFrame, lists: list[str], k: int) -> DataFrame:
    """The best ``k`` of what all tasks found for each list, with their ``rank``."""
    order = Window.partitionBy(*lists).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   id_col: str = "id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that stay
    clearly below the positive.

    ``vector_col`` is an array of whole numbers; a score is the inner product with the anchor. An
    anchor's positives are the first ``positives`` other rows of its label. Negatives score from
    ``lowest`` to ``highest`` per cent of the positive. Higher scores come first, ties by smaller
    id. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; nothing for pairs without a negative.

    Rows with a null id, label, vector or component take no part. Of anchors with one id the
    first by label and vector counts; other rows that repeat an id each count. Short vectors end
    in zeros. Scores from 2**50 on are an error.
    """
    scratch = Scratch(rows.sparkSession, "hard-negatives")
    source = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<long>").alias("vector"), is_anchor.alias("anchor")) \
        .where("id is not null and label is not null and forall(vector, x -> x is not null)")
    anchors = scratch.store(source.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    others = source.drop("anchor")
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    blocks, found = -(-count // ANCHOR_BLOCK), None
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = Residues(_matrix(pa.concat_arrays(table["vector"].chunks), width))
        near = _first(others.mapInArrow(_best_positives(ids, labels, vectors, positives), "anchor long, id long, score long"),
                      ["anchor"], positives).toArrow()
        pair = {"anchor": near["anchor"].to_numpy(), "place": near["rank"].to_numpy().astype(np.int64),
                "positive_id": near["id"].to_numpy(), "positive_score": near["score"].to_numpy(), "score": near["score"].to_numpy()}
        pair["anchor_id"] = ids[pair["anchor"]]
        hard = _first(others.mapInArrow(
            _best_negatives(labels, vectors, pair, negatives, lowest, highest),
            "anchor long, place long, positive_id long, positive_score long, anchor_id long, id long, score long"),
            ["anchor", "place"], negatives)
        hard = scratch.store(hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                         "positive_score", F.col("score").alias("negative_score")))
        found = hard if found is None else found.union(hard)
    return found if found is not None else rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
