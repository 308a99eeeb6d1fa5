import itertools

import numpy as np
from pyspark.sql import functions as F

from tallyho.llm.language_id import identify_language, learn_languages, train


def test_probabilities_add_up():
    words = {"x": {"abab": 5, "ba": 3, "cab": 1}, "y": {"aaaa": 2, "b": 9}}
    models = train(words)
    # all words of up to 7 letters over the known letters and one unknown letter
    total = np.zeros(2)
    for n in range(8):
        every = ["".join(w) for w in itertools.product("abc?", repeat=n)]
        total += (2.0 ** models.word_costs(every)).sum(axis=0)
    assert (total > 0.9).all() and (total <= 1 + 1e-9).all()
    assert models.word_costs(["abab"])[0].argmax() == 0
    assert models.word_costs(["aaaa"])[0].argmax() == 1


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    models = learn_languages(docs.where(~held_out))
    rows = identify_language(docs.where(held_out), models).join(docs.select("doc_id", "lang"), "doc_id") \
        .where("lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 1500
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert sum(r.foreign for r in rows) / len(rows) < 0.01
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, make_docs):
    labelled = make_docs(["the cat and the dog", "le chat et le chien", None, ""] * 3) \
        .withColumn("lang", F.when(F.col("text").startswith("t"), "en").when(F.col("text").startswith("l"), "fr"))
    models = learn_languages(labelled)
    texts = [None, "", "12 !?", "The dog", "LE CHIEN", "the " * 30000, "x1"]
    got = {r.doc_id: r.lang_pred for r in identify_language(make_docs(texts), models).collect()}
    assert [got[i] for i in range(6)] == ["und", "und", "und", "en", "fr", "en"]
    assert got[6] in ("en", "fr")
    assert identify_language(make_docs([]), models).count() == 0
    nothing = learn_languages(labelled.where("false"))
    assert [r.lang_pred for r in identify_language(make_docs(["the"]), nothing).collect()] == ["und"]


def test_small_languages_are_calibrated(spark, make_docs):
    rng = np.random.default_rng(3)
    draw = lambda letters: " ".join("".join(rng.choice(list(letters), rng.integers(2, 6))) for _ in range(60))
    labelled = make_docs([draw("abcde") for _ in range(30)] + [draw("fghij") for _ in range(3)] + [draw("klmno")]) \
        .withColumn("lang", F.when(F.col("doc_id") < 30, "x").when(F.col("doc_id") < 33, "y").otherwise("z"))
    models = learn_languages(labelled)
    assert np.isfinite(models.most_bits).all()
    texts = [draw("abcde"), draw("fghij"), draw("klmno"), draw("pqrstuvw")]
    rows = {r.doc_id: r for r in identify_language(make_docs(texts), models).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["x", "y", "z"]
    assert [rows[i].foreign for i in (0, 3)] == [False, True]
