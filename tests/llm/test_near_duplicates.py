import random
import re

import pytest

from tallyho.llm.components import components
from tallyho.llm.near_duplicates import near_duplicates
from tallyho.llm.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def plain_groups(rows):
    """Components by comparing every pair."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for x in range(len(sets)):
        for y in range(x):
            a, b = sets[x][1], sets[y][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(x)] = find(y)
    low = {}
    for x, (i, _) in enumerate(sets):
        low[find(x)] = min(i, low.get(find(x), i))
    return sorted((i, len(s), low[find(x)], i == low[find(x)]) for x, (i, s) in enumerate(sets))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_equals_comparing_all_pairs(make_docs):
    rng = random.Random(3)
    texts = [None, "", "  \n", "one two", "ONE\ttwo", "one two three four five", "é É", "É é", "z " * 9000]
    for _ in range(12):  # made-up groups: edits from light to heavy around the threshold
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(40, 200))]
        texts += [edited(rng, words, rng.randrange(0, 6)) for _ in range(rng.randrange(2, 25))]
    rng.shuffle(texts)
    got = near_duplicates(make_docs(texts)).collect()
    assert sorted(tuple(r) for r in got) == plain_groups(list(enumerate(texts)))


def test_large_bucket_of_near_copies(make_docs):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(100)]
    texts = [edited(rng, words, rng.randrange(1, 4)) for _ in range(700)]
    got = near_duplicates(make_docs(texts)).collect()
    assert sorted(tuple(r) for r in got) == plain_groups(list(enumerate(texts)))


def test_near_copies_without_ids(make_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(100)]
    texts = [edited(rng, words, 1) for _ in range(3000)]
    got = near_duplicates(make_docs(texts + texts[:500] + ["alone"], [None] * 3400 + [9] * 100 + [None])).collect()
    assert len(got) == 3501
    assert {r.component_id for r in got if r.n_shingles > 1} == {9}
    assert [(r.component_id, r.kept) for r in got if r.n_shingles == 1] == [(None, True)]


def test_test_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        got = sorted(tuple(r) for r in near_duplicates(docs).collect())
        assert got == plain_groups(rows)


def test_empty_table_and_odd_ids(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    got = near_duplicates(make_docs(["a b", "a b", "a b", "c"], [None, 4, 4, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == \
        [(-1, -1, True), (-1, 4, False), (4, 4, True), (4, 4, True)]


@pytest.mark.parametrize("n", [1, 40])
def test_components_of_a_path(spark, n):
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 101), (7, 7)], "x long, y long")
    got = {r.node: r.component for r in components(edges, Scratch(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(1, n + 1)}, 101: 100}
