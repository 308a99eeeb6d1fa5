import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyho.llm.toxicity import FtrlProximal, learn_toxicity, score_toxicity, text_features
from tallyho.llm.words import text_blocks


def test_features_of_each_text():
    rows = ["a b c", "", "a b c a b c", "b", "c"]
    block = next(text_blocks(pa.array(rows)))
    row, feature = text_features(block)
    of = [set(feature[row == i].tolist()) for i in range(len(rows))]
    assert [len(x) for x in of] == [6, 0, 9, 1, 1]  # a b c ab bc a_c, then also ca c_b b_a
    assert of[0] < of[2] and of[3] < of[0] and of[4] < of[0] and of[3] != of[4]


def test_steps_equal_a_plain_version():
    """The same learner written with dictionaries, one feature at a time."""
    rng = np.random.default_rng(2)
    texts = [(np.unique(rng.integers(0, 30, 8)), float(rng.random() < 0.4)) for _ in range(400)]
    model = FtrlProximal(30, rate=0.7, beta=1.5, l1=0.9)
    z, n = {}, {}

    def weight(i):
        pull = z.get(i, 0.0)
        l1 = 0.9 if i < 29 else 0.0
        if abs(pull) <= l1:
            return 0.0
        return -(pull - math.copysign(l1, pull)) / ((1.5 + math.sqrt(n.get(i, 0.0))) / 0.7)

    for features, target in texts:
        model.learn(features, target)
        weights = {i: weight(i) for i in features.tolist()}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - target
        for i, w in weights.items():
            old = n.get(i, 0.0)
            n[i] = old + gradient ** 2
            z[i] = z.get(i, 0.0) + gradient - (math.sqrt(n[i]) - math.sqrt(old)) / 0.7 * w
    assert np.allclose(model.weights(slice(None)), [weight(i) for i in range(30)])
    assert (model.weights(slice(None)) != 0).any()


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = learn_toxicity(docs.where(~held_out), labels)
    assert 10 < len(model.features) < 5000
    rows = score_toxicity(docs.where(held_out), model).join(labels, "doc_id").collect()
    toxic = np.array([r.toxicity for r in rows if r.toxic == 1])
    clean = np.array([r.toxicity for r in rows if r.toxic == 0])
    assert len(toxic) > 50
    assert (toxic[:, None] > clean).mean() > 0.97
    assert (toxic >= 0.5).mean() > 0.75
    assert (clean >= 0.5).mean() < 0.005


def test_copies_odd_texts_and_clashing_columns(spark, make_docs):
    # made-up texts; "grue" marks the toxic ones
    texts = [f"word{i % 50} said {'grue' if i % 6 == 0 else 'thing'} twice{i}" for i in range(600)]
    copies = ["word1 said other things"] * 2000  # wrongly labelled, but one text
    docs = make_docs([*texts, *copies, None, ""]).withColumn("place", F.lit("x")).withColumn("target", F.lit("y"))
    labels = docs.select("doc_id", F.when(F.col("text").isNull(), None).otherwise(
        (F.col("text").contains("grue") | F.col("text").contains("other")).cast("int")).alias("toxic"))
    model = learn_toxicity(docs, labels.union(labels))
    odd = ["GRUE!", "a thing", None, "", "said, " * 100_000 + "grue.", "word1 said", "other"]
    got = {r.doc_id: r.toxicity for r in score_toxicity(make_docs(odd), model).collect()}
    assert got[0] > 0.5 and got[4] > 0.5
    assert max(got[i] for i in (1, 2, 3, 5)) < 0.5 and got[2] == got[3]
    assert score_toxicity(make_docs([]), model).count() == 0


def test_nothing_to_learn_from(spark, make_docs):
    docs = make_docs(["a b", None])
    labels = spark.createDataFrame([(5, 1), (None, 1), (0, None)], "doc_id long, toxic int")
    assert [r.toxicity for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()] == [0.0, 0.0]


def test_a_part_of_the_texts(spark, make_docs):
    docs = make_docs([f"t{i} {'grue' if i % 2 else 'thing'}" for i in range(2000)])
    labels = docs.select("doc_id", F.col("text").contains("grue").cast("int").alias("toxic"))
    model = learn_toxicity(docs, labels, sample_bytes=100_000)
    rows = score_toxicity(docs, model).collect()
    assert all((r.toxicity > 0.5) == (r.doc_id % 2 == 1) for r in rows)
