import random

import numpy as np

from tallyho.llm.decontamination import MASKS, benchmark_overlaps, fullest_overlap


def test_finds_passages_with_replaced_words(spark, make_docs):
    rng = random.Random(2)
    new = lambda n: [f"w{rng.randrange(20000)}" for _ in range(n)]
    items = [new(n) for n in (40, 25, 13, 9, 60)]
    docs, expected = [None, "", "one", " ".join(new(3000))], set()
    for i, item in enumerate(items * 30):
        text = list(item)
        if len(item) > 20:  # replace up to one word in eight
            for k in range(rng.randrange(8), len(text), 8):
                text[k] = "other"
        docs.append(" ".join(new(rng.randrange(50)) + text + new(rng.randrange(50))).upper())
        expected.add((len(docs) - 1, i % len(items)))
    docs.append(" ".join(items[0][:12]))  # too short to count
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, "x"), (77, None)],
                                  "item_id long, text string")
    rows = benchmark_overlaps(make_docs(docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    for r in rows:
        words = docs[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
        assert sum(w in items[r.item_id] for w in words) >= r.n_equal >= 0.8 * r.n_words


def test_overlap_has_the_most_equal_words():
    rng = np.random.default_rng(4)
    for _ in range(400):
        same = rng.random(rng.integers(0, 30)) < rng.choice([0.5, 0.8, 0.9])
        start, end, n = fullest_overlap(same)
        sums = [same[i:j].sum() for i in range(len(same)) for j in range(i + 1, len(same) + 1) if 5 * same[i:j].sum() >= 4 * (j - i)]
        assert n == same[start:end].sum() == max(sums, default=0)
        assert 5 * n >= 4 * (end - start)


def test_finds_short_items_with_two_replaced_words(spark, make_docs):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(20000)}" for _ in range(rng.randrange(18, 25))] for _ in range(150)]
    docs = []
    for item in items:
        text = list(item)
        for k in rng.sample(range(len(text)), 2):
            text[k] = "other"
        docs.append("before it " + " ".join(text) + " after it")
    docs[0] = " ".join("other" if k in (2, 15) else w for k, w in enumerate(items[0][:18]))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = benchmark_overlaps(make_docs(docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(len(items))}


def test_equals_plain_search_on_the_test_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, bench).collect()}
    runs = {}
    for item in bench.collect():
        words = item.text.lower().split()
        for i in range(len(words) - 12):
            runs.setdefault(tuple(words[i:i + 13]), set()).add(item.item_id)
    exact = set()
    for doc in docs.collect():
        words = doc.text.lower().split()
        for i in range(len(words) - 12):
            exact |= {(doc.doc_id, item) for item in runs.get(tuple(words[i:i + 13]), ())}
    assert exact and exact <= got
    assert len(got) < 1.5 * len(exact)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(make_docs([]), none).count() == 0
    assert benchmark_overlaps(make_docs(["a b c d e f g h i j k l m n"]), none).count() == 0


def test_some_mask_fits_every_stretch_with_four_in_five_words_equal():
    # fewest replaced words in n that leave no mask a place, by which of the last 13 are replaced;
    # a longer stretch has a half with as many equal words in five
    last = np.arange(1 << 13)
    fits = np.any([last & int(mask, 2) == 0 for mask in MASKS], axis=0)
    fewest = np.where(last == last[-1], 0, 1000)
    for n in range(1, 100):
        fewest = np.minimum(fewest[last >> 1], fewest[last >> 1 | 1 << 12]) + (last & 1)
        fewest[fits] = 1000
        assert n - fewest.min() < 13 or 5 * fewest.min() > n


def test_finds_regular_replacements_at_every_distance(spark, make_docs):
    item = [f"w{i}" for i in range(40)]
    docs = [" ".join("other" if k % step == first else w for k, w in enumerate(item)) for step in range(5, 20) for first in range(step)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in benchmark_overlaps(make_docs(docs), bench).collect()} == set(range(len(docs)))


def test_ignores_the_case_of_accented_letters(spark, make_docs):
    item = "él pidió más café según costó aquí también después quizás jamás volvió así"
    bench = spark.createDataFrame([(1, item), (2, "ÉTÉ ÇA OÙ DÉJÀ VOILÀ ŒUVRE TÊTE FORÊT NOËL")], "item_id long, text string")
    docs = make_docs([item.upper(), "été ça où déjà voilà œuvre tête forêt noël"])
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, bench).collect()} == {(0, 1), (1, 2)}


def test_finds_items_of_a_few_words(spark, make_docs):
    bench = spark.createDataFrame([(1, "two Words"), (2, "the capital of France is Paris"), (3, "one"), (4, " ")], "item_id long, text string")
    docs = make_docs(["some two words two words", "two", "it says the capital of france is paris .", "the capital of france is lyon", "one"])
    rows = benchmark_overlaps(docs, bench).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 1, 2, 2), (2, 2, 2, 6, 6), (4, 3, 0, 1, 1)]


def test_texts_that_repeat_one_word(spark, make_docs):
    bench = spark.createDataFrame([(1, "ha " * 60)], "item_id long, text string")
    rows = benchmark_overlaps(make_docs(["ha " * 60_000, "ha " * 12]), bench).collect()
    assert [(r.doc_id, r.item_id, r.n_equal) for r in rows] == [(0, 1, 60)]
