"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of the letters of a word, given up to
``ORDER`` - 1 letters before. The models share sorted arrays of 64-bit n-gram hashes, with a
column of log probabilities for each language. A text gets the language in which its
letters cost the fewest bits on average.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import mix, text_blocks, words_of

ORDER = 5
SAMPLE_DOCS = 1000
_CALIBRATION = 200
_START, _END = "\x02", "\x03"


def letters_only(word: str) -> str:
    """A word as the models see it: lower-case letters, or nothing."""
    word = word.lower()
    return word if word.isalpha() else "".join(c for c in word if c.isalpha())


def _ngrams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each character of the words, for n = 1 to ORDER; 0
    where the word has too few characters before. Also each character's word, and whether
    it is the start mark."""
    text = "".join(f"{_START}{w}{_END}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = codes == ord(_START)
    word = np.cumsum(first) - 1
    place = np.arange(len(codes)) - np.flatnonzero(first)[word] if len(codes) else word
    grams = []
    for n in range(1, ORDER + 1):
        found = np.full(len(codes), n, np.uint64)
        for back in range(n - 1, -1, -1):
            found[back:] = mix(found[back:] + codes[:max(len(codes) - back, 0)] * np.uint64(0x9E3779B97F4A7C15))
        grams.append(np.where(place >= n - 1, found | np.uint64(1), np.uint64(0)))
    return grams, word, first


@dataclass
class LanguageModels:
    """Log2 probabilities of known n-grams, and of leaving a known context, by language."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    cost: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    leave: list[np.ndarray] = field(default_factory=list)
    sharpness: float = 20.0
    most_bits: np.ndarray | None = None

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Log2 probability of each word in each language; 0 for words without letters."""
        grams, word, first = _ngrams(words)
        total = np.zeros((len(grams[0]), len(self.languages)))
        for n in range(ORDER):
            at, known = _find(self.keys[n], grams[n])
            if n:
                before = np.concatenate([[np.uint64(0)], grams[n - 1][:-1]])
                where, seen = _find(self.contexts[n], np.where(grams[n] > 0, before, np.uint64(0)))
                total[seen] += self.leave[n][where[seen]]
            else:
                total[:] = self.leave[0]
            total[known] = self.cost[n][at[known]]
        total[first] = 0
        out = np.zeros((len(words), len(self.languages)))
        np.add.at(out, word, total)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def train(counts: dict[str, dict[str, int]]) -> LanguageModels:
    """Models from the number of times each word (see ``letters_only``) stands in each language."""
    models = LanguageModels(sorted(counts))
    size = len(models.languages)
    parts = []
    for language in models.languages:
        words = list(counts[language])
        grams, word, start = _ngrams(words)
        times = np.array([counts[language][w] for w in words], float)
        parts.append((grams, ~start, times[word]))
    letters = len(np.unique(np.concatenate([g[0] for g, _, _ in parts]))) + 1
    for n in range(ORDER):
        # known n-grams of each language with their context, the n-gram without its first
        # letter, and their count: below the top order the number of different letters that
        # precede them, or of occurrences where the word begins there
        tables = []
        for grams, letter, times in parts:
            use = (grams[n] > 0) & letter
            count = times[use]
            if n < ORDER - 1:
                longer = grams[n + 1][use]
                new = np.zeros(len(longer), bool)
                new[np.unique(longer, return_index=True)[1]] = True
                count = np.where(longer > 0, new, count).astype(float)
            context = np.concatenate([[np.uint64(0)], grams[n - 1][:-1]])[use] if n else np.zeros(len(count), np.uint64)
            keys, at, where = np.unique(grams[n][use], return_index=True, return_inverse=True)
            tables.append((keys, context[at], grams[n - 1][use][at], np.bincount(where, count, len(keys))))
        keys, at = np.unique(np.concatenate([t[0] for t in tables]), return_index=True)
        contexts, context = np.unique(np.concatenate([t[1] for t in tables])[at], return_inverse=True)
        count = np.zeros((len(keys), size))
        for i, table in enumerate(tables):
            count[np.searchsorted(keys, table[0]), i] = table[3]
        total, kinds = np.zeros((2, len(contexts), size))
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        once, twice = (count == 1).sum(axis=0), (count == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        spare = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = 1 / letters
        if n:
            shorter = np.concatenate([t[2] for t in tables])[at]
            lower = 2.0 ** models.cost[n - 1][np.searchsorted(models.keys[n - 1], shorter)]
        chance = np.maximum(count - discount, 0) / np.maximum(total, 1)[context] + spare[context] * lower
        models.keys.append(keys)
        models.cost.append(np.log2(chance))
        models.contexts.append(contexts)
        models.leave.append(np.log2(spare) if n else np.log2(spare.reshape(-1, size)[0] / letters))
    return models


class _KnownWords:
    """Costs of the words that a task has met, in arrays sorted by the words' hashes."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.costs = np.zeros((0, len(self.models.languages) + 1))

    def costs_of(self, data: np.ndarray, words) -> np.ndarray:
        """For each word its cost in each language, and last the letters it has, counting the
        end of a word as one; all 0 for a word without letters."""
        keys, first, where = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > 1_000_000:
            self.clear()
        new = np.flatnonzero(~_find(self.keys, keys)[1])
        texts = [letters_only(data[s:e].tobytes().decode("utf-8", "replace"))
                 for s, e in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)]
        costs = np.zeros((len(new), self.costs.shape[1]))
        some = np.array([i for i, t in enumerate(texts) if t], np.int64)
        for i in range(0, len(some), 50_000):
            part = some[i:i + 50_000]
            costs[part, :-1] = self.models.word_costs([texts[k] for k in part])
            costs[part, -1] = [len(texts[k]) + 1 for k in part]
        merged = np.concatenate([self.keys, keys[new]])
        order = np.argsort(merged, kind="stable")
        self.keys, self.costs = merged[order], np.concatenate([self.costs, costs])[order]
        return self.costs[np.searchsorted(self.keys, keys)][where]


def _mean_costs(models: LanguageModels):
    """Log2 probability per letter of each text in each language; null without letters."""
    def rows(batches):
        known = _KnownWords(models)
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                words = words_of(texts)
                total = np.zeros((len(words.hash) + 1, len(models.languages) + 1))
                np.cumsum(known.costs_of(texts.data, words), axis=0, out=total[1:])
                total = total[words.splits[1:]] - total[words.splits[:-1]]
                some = total[:, -1] > 0.5
                mean = total[:, :-1] / np.maximum(total[:, -1:], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     pa.array([m if s else None for m, s in zip(mean, some, strict=True)], pa.list_(pa.float64()))],
                    ["doc_id", "costs"])
    return rows


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Train on all words of about ``sample_docs`` documents of each language, chosen by a hash of
    their id. The driver holds the different words of these documents.

    Before that, a sixth of each language's documents, at least one and at most about
    ``_CALIBRATION``, is set aside. They set how sharply costs turn into a score, and the bits
    per letter beyond which a text counts as none of the languages. A language with a single
    document is trained on it and takes the widest limit of the others.
    Rows without a language or text are passed over. The number of languages must be small.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("low"), F.max(draw).alias("high")).collect()
    if not sizes:
        return LanguageModels([])
    # documents drawn up to ``aside`` calibrate, those after it up to ``end`` train
    aside = {r["lang"]: max(r["low"], min(_CALIBRATION / (sample_docs + _CALIBRATION), _CALIBRATION / r["n"])) for r in sizes}
    for r in sizes:
        if aside[r["lang"]] >= r["high"]:
            aside[r["lang"]] = r["low"] if r["low"] < r["high"] else -1.0
    end = {r["lang"]: aside[r["lang"]] + sample_docs / r["n"] for r in sizes}
    of_language = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")]
    words = labelled.where((draw > of_language(aside)) & (draw <= of_language(end))) \
        .select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")) \
        .groupBy("lang", "word").count()
    counts: dict[str, dict[str, int]] = {r["lang"]: {} for r in sizes}
    for r in words.toLocalIterator():
        if word := letters_only(r["word"]):
            counts[r["lang"]][word] = counts[r["lang"]].get(word, 0) + r["count"]
    models = train(counts)
    _calibrate(models, labelled.where(draw <= of_language(aside)))
    return models


def _calibrate(models: LanguageModels, labelled: DataFrame) -> None:
    # the language travels in place of the id
    index = F.array_position(F.array(*map(F.lit, models.languages)), F.col("lang")) - 1
    rows = labelled.select(index.alias("i"), "text").mapInArrow(_mean_costs(models), "i long, costs array<double>") \
        .where("costs is not null").collect()
    models.most_bits = np.full(len(models.languages), np.inf)
    if not rows:
        return
    own = np.array([r["i"] for r in rows])
    costs = np.array([r["costs"] for r in rows])
    gap = costs - costs[np.arange(len(own)), own][:, None]
    loss = {s: np.log(np.exp(np.clip(s * gap, None, 500)).sum(axis=1)).mean() for s in 2.0 ** np.arange(0, 7, 0.5)}
    models.sharpness = float(min(loss, key=loss.get))
    for i in np.unique(own):
        models.most_bits[i] = 1.25 * -costs[own == i, i].min()
    models.most_bits[np.isinf(models.most_bits)] = models.most_bits[np.unique(own)].max()


def identify_language(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text, from all of its words.

    Returns doc_id, lang_pred, score (0 to 1, the share of that language among all when costs
    are weighed as calibrated) and foreign (true if the text costs more bits per letter than
    any calibration text of that language by a quarter, so it is likely none of them). A
    text that is null or has no letter gets ``und``, score 0 and foreign true, and so does
    every text if no language was learned. Rows that repeat are judged alike.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    if not models.languages:
        return source.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("foreign"))
    costs = source.mapInArrow(_mean_costs(models), "doc_id long, costs array<double>")
    best = F.array_max("costs")
    at = F.array_position("costs", best).cast("int")
    weights = F.aggregate("costs", F.lit(0.0), lambda total, c: total + F.exp(models.sharpness * (c - best)))
    limits = F.array(*(F.lit(float(x)) for x in models.most_bits))
    none = F.col("costs").isNull()
    return costs.select(
        "doc_id", F.when(none, "und").otherwise(F.get(F.array(*map(F.lit, models.languages)), at - 1)).alias("lang_pred"),
        F.when(none, 0.0).otherwise(1 / weights).alias("score"),
        F.when(none, True).otherwise(-best > F.get(limits, at - 1)).alias("foreign"))
