"""Toxic texts found by a sparse linear model of words, word pairs and skip-grams.

The model is logistic regression, learned online by follow-the-regularised-leader with
proximal steps: each feature has a learning rate of its own, which falls with the gradients
it has met, and an L1 penalty keeps a feature's weight at exactly 0 until enough texts speak
for it. What remains are a few hundred weights, which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch
from tallyho.llm.words import Texts, mix, text_blocks, words_of

FEATURE_BITS = 20
_BIAS = 1 << FEATURE_BITS
_ROW_BYTES = 256  # what a text counts in the sample besides its own bytes


def plain_words(text: Column) -> Column:
    """``text`` in lower case with one blank for each run of other characters than letters,
    marks and digits; null becomes empty."""
    return F.coalesce(F.lower(F.regexp_replace(text.cast("string"), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(""))


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) for every word, pair of neighbours, and pair with one word between them.
    Repeats within a row are kept; no pair spans two rows."""
    words = words_of(texts, fold_case=False)
    row = np.repeat(np.arange(len(texts)), np.diff(words.splits))
    rows, hashes = [row], [mix(words.hash)]
    for apart in (1, 2):
        same = row[apart:] == row[:-apart]
        rows.append(row[apart:][same])
        hashes.append(mix(words.hash[:-apart][same] * np.uint64(2 * apart + 1) + words.hash[apart:][same]))
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class FtrlProximal:
    """Logistic regression over sets of present features, learned one text at a time.

    ``rate`` scales the learning rates, ``l1`` is how much more gradient must point one way than
    the other before a feature gets a weight. The last feature, the bias, is free of it.
    """

    def __init__(self, size: int, rate: float = 2.0, beta: float = 1.0, l1: float = 8.0) -> None:
        self.rate, self.beta = rate, beta
        self.l1 = np.full(size, l1)
        self.l1[-1] = 0.0
        self.pull = np.zeros(size)
        self.squares = np.zeros(size)

    def weights(self, features) -> np.ndarray:
        pull = self.pull[features]
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.l1[features], 0) * self.rate / (self.beta + np.sqrt(self.squares[features]))

    def learn(self, features: np.ndarray, target: float) -> None:
        """``target`` is the share (0 to 1) of labels that call the text toxic."""
        weights = self.weights(features)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - target
        before = self.squares[features]
        after = before + gradient * gradient
        self.pull[features] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[features] = after


@dataclass
class ToxicityModel:
    """The features with a weight, in ascending order, and their weights. The last feature,
    which every text has, is the bias. Empty if there was nothing to learn from."""

    features: np.ndarray
    weights: np.ndarray

    def margins(self, texts: Texts) -> np.ndarray:
        """Log odds of each text."""
        row, feature = text_features(texts)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[at] == feature
        # a feature counts once for a text, however often it stands there
        present = np.unique(row[known] * len(self.features) + at[known])
        row, at = np.divmod(present, len(self.features))
        bias = self.weights[-1] if self.features[-1] == _BIAS else 0.0
        return bias + np.bincount(row, self.weights[at], minlength=len(texts))


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the distinct features of each text and the bias (columns: place, target, text)."""
    bias = np.int32(_BIAS).tobytes()
    for batch in batches:
        for texts in text_blocks(batch.column(2)):
            row, feature = text_features(texts)
            present = np.unique((row << FEATURE_BITS) + feature)
            ends = np.searchsorted(present, np.arange(len(texts) + 1) << FEATURE_BITS)
            packed = (present & (_BIAS - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), batch.column(1).slice(texts.first, len(texts)),
                 pa.array([packed[s:e].tobytes() + bias for s, e in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                ["place", "target", "features"])


def _fit(passes: int):
    def weights(batches):
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        rows.sort()
        sets = [(np.frombuffer(packed, np.int32), target) for _, target, packed in rows]
        model = FtrlProximal(_BIAS + 1)
        for turn in range(passes if sets else 0):
            for i in np.random.default_rng(turn).permutation(len(sets)):
                model.learn(*sets[i])
        found = model.weights(slice(None))
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(found[kept])], ["feature", "weight"])
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                   sample_bytes: int = 64 << 20, passes: int = 5) -> ToxicityModel:
    """Learn from the documents whose id has a label (1: toxic, 0: not).

    Equal texts count as one, with the mean of their labels, so that a text with thousands of
    copies weighs no more than any other. Rows without an id, text or label are passed over.
    Of these texts a random part of about ``sample_bytes`` bytes is learned from (all, if they
    are fewer), ``passes`` times in random order. Finding their features is spread over the
    cluster; only the packed features of that bounded part meet in one task.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")) \
        .where("id is not null and label is not null").groupBy("id").agg(F.avg("label").alias("label"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    texts = source.select("id", F.xxhash64("text").alias("place"), F.octet_length("text").alias("bytes")) \
        .join(marks, "id").groupBy("place") \
        .agg(F.avg("label").alias("target"), F.min("id").alias("id"), F.max("bytes").alias("bytes"))
    texts = scratch.store(texts)
    size = texts.agg(F.sum(F.col("bytes") + _ROW_BYTES)).first()[0]
    if not size:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    # a few hundred thousand rows at most, as each counts _ROW_BYTES
    drawn = texts.where(F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < min(1.0, sample_bytes / size) * (1 << 30))
    found = source.join(F.broadcast(drawn.drop("bytes")), "id").where(F.xxhash64("text") == F.col("place"))
    sets = found.select("place", "target", plain_words(F.col("text")).alias("text")) \
        .mapInArrow(_feature_sets, "place long, target double, features binary")
    # rows that repeat an id and its text stand here more than once
    sets = scratch.store(sets.dropDuplicates(["place"]))
    rows = sets.repartition(1).mapInArrow(_fit(passes), "feature long, weight double").collect()
    rows.sort()
    return ToxicityModel(np.array([r["feature"] for r in rows], np.int64), np.array([r["weight"] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability (``toxicity``, 0 to 1) that each text is toxic, from all of its words.

    Returns doc_id and toxicity, one row for each row of ``docs``. A null or empty text has no
    features and gets the chance that the model gives any text; if the model is empty, every
    text gets 0.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("text"))
    if not len(model.features):
        return source.select("doc_id", F.lit(0.0).alias("toxicity"))

    def scores(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                chance = 1 / (1 + np.exp(-np.clip(model.margins(texts), -35, 35)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(chance)],
                                                 ["doc_id", "toxicity"])
    return source.mapInArrow(scores, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, toxicity double")
