import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm.language_model import from_planes, pack_sorted, score_texts, to_planes, unpack_sorted


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_counts_and_base_score(spark, make_docs):
    rng = random.Random(8)
    texts = [None, "", "É é A a", "a " * 20_000] + [" ".join(rng.choices("the a B b c\nd é".split(" "), k=rng.randrange(30))) for _ in range(300)]
    texts += [f"new{i}" for i in range(5)]
    train = Counter(w for i, t in enumerate(texts) if i % 3 for w in words(t))
    n, v = sum(train.values()), len(train)
    rows = score_texts(make_docs(texts), F.col("doc_id") % 3 != 0).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        tokens = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in train for w in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in tokens))
        assert r.score < 0


def test_chances_add_up(make_docs):
    """After each known word, the chances of all words and one unknown word make 1."""
    texts = ["a b a b c", "b c a", "a a b c c", "c b", "b"] * 4
    vocabulary = ["a", "b", "c", "other"]
    trials = [""] + vocabulary + [f"{x} {y}" for x in vocabulary for y in vocabulary]
    rows = score_texts(make_docs(texts + trials), F.col("doc_id") < len(texts)).collect()
    chance = {trials[r.doc_id - len(texts)]: 10 ** r.score for r in rows if r.doc_id >= len(texts)}
    # texts of up to two words are a part of all texts
    assert 0.1 < sum(chance.values()) < 1
    assert chance["b c"] > chance["c b"]


def test_held_out_texts_are_less_surprising_than_by_single_words(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = score_texts(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) != 2).where("not learned").collect()
    assert sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)


def test_few_rows(make_docs):
    assert score_texts(make_docs([]), F.lit(True)).count() == 0
    (row,) = score_texts(make_docs(["a b"]), F.lit(None).cast("boolean")).collect()
    assert row.score == row.base_score == row.n_known == row.train_tokens == 0


def test_scores_equal_a_plain_model(make_docs):
    """Weights and chances from plain dictionaries, each document's own words left out while learning."""
    rng = random.Random(5)
    follow = {w: rng.choices("abcdefgh", k=3) for w in "abcdefgh"}
    texts = []
    for _ in range(300):
        text = [rng.choice("abcdefgh")]
        while rng.random() < 0.95:
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.8 else f"r{rng.randrange(200)}" if rng.random() < 0.3 else rng.choice("abcdefgh"))
            follow.setdefault(text[-1], rng.choices("abcdefgh", k=3))
        texts.append(" ".join(text))
    learned = [i % 4 != 0 for i in range(len(texts))]
    pairs_of = lambda t: list(zip(["start", *words(t)[:-1]], words(t), strict=True))
    single, pair = Counter(), Counter()
    for t, use in zip(texts, learned, strict=True):
        if use:
            single.update(words(t))
            pair.update(pairs_of(t))
    docs, n, v = sum(learned), sum(single.values()), len(single)

    def chances(t, leave_out):
        own_single, own_pair = (Counter(words(t)), Counter(pairs_of(t))) if leave_out else (Counter(), Counter())
        for a, b in pairs_of(t):
            before = docs - leave_out if a == "start" else single[a] - own_single[a]
            yield before.bit_length(), ((pair[a, b] - own_pair[a, b]) / max(before, 1),
                                        (single[b] - own_single[b]) / (n - own_single.total()), 1 / (v + 1))

    seen = [c for t, use in zip(texts, learned, strict=True) if use for c in chances(t, True)]
    weights = {size: [1 / 3] * 3 for size in range(65)}
    for _ in range(100):
        total = {size: [0.01] * 3 for size in weights}
        for size, parts in seen:
            mixed = [w * p for w, p in zip(weights[size], parts, strict=True)]
            for k in range(3):
                total[size][k] += mixed[k] / sum(mixed)
        weights = {size: [x / sum(t) for x in t] for size, t in total.items()}
    for r in score_texts(make_docs(texts), F.col("doc_id") % 4 != 0).collect():
        expected = 0
        for size, parts in chances(texts[r.doc_id], False):
            use = weights[size] if size else [0, *weights[size][1:]]
            expected += math.log10(sum(w * p for w, p in zip(use, parts, strict=True)) / sum(use))
        assert r.score == pytest.approx(expected, rel=0.02, abs=0.02)


def test_planes_round_trip():
    rng = np.random.default_rng(6)
    for n, bits in ((0, 8), (1, 63), (1000, 63), (1000, 20)):
        values = rng.integers(0, 1 << bits, n)
        assert (from_planes(to_planes(values)) == values).all()
        keys = np.unique(values.astype(np.uint64) * np.uint64(2))
        assert (unpack_sorted(pack_sorted(keys)) == keys).all()
