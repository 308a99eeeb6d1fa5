import random

import corpus_pipeline as pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    new = lambda n: " ".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") + str(rng.randrange(999)) for _ in range(n))
    text = {i: new(200) for i in range(40)}
    shared, item = new(120), new(30)
    text[40], text[41] = text[3], text[4] + " one more"     # an exact and a near copy
    text[42], text[43] = f"{new(150)} {shared} {new(50)}", f"{new(90)} {shared}"
    text[44] = f"{new(90)} {item} {new(90)}"
    text[45], text[46], text[47] = "too short", None, ""
    rows = [(i, t, "en", "web", len(t or "")) for i, t in text.items()] + [(None, new(100), None, None, None), (0, text[0], "en", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for i, (name, stage) in enumerate(pipeline.STAGES):
        after = stage(spark, docs, str(tmp_path))
        if i < 4:
            assert after.dtypes == docs.dtypes
        after.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept[name] = sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect())
        if name == "repeated passages":
            left = {r.doc_id: r for r in docs.collect()}
            assert shared[5:-5] not in left[42].text and shared[5:-5] not in left[43].text
            assert left[7].text == text[7] and left[42].n_chars == len(left[42].text)
    assert kept["quality rules"] == sorted([-1, 0, *range(45)])
    assert kept["near-duplicates"] == kept["repeated passages"] == [-1, *range(40), 42, 43, 44]
    assert kept["benchmark leaks"] == [-1, *range(40), 42, 43]
    assert sorted(set(kept["packing"])) == kept["benchmark leaks"]
    assert pipeline.run(spark, str(tmp_path)).count() == len(kept["packing"])


def test_repeated_passages_are_measured_in_words(spark):
    rng = random.Random(5)
    new = lambda n, size: " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(size)) for _ in range(n))
    letters, short, fewer, long = new(51, 1), new(51, 3), new(45, 5), new(40, 11)
    texts = [f"{new(60, 6)} {shared} {new(60, 6)}" for shared in (letters, short, fewer, long) for _ in range(2)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i, shared in enumerate((letters, short, fewer, long)):
        for doc in (2 * i, 2 * i + 1):
            if shared is fewer:
                assert left[doc] == texts[doc]
            else:
                assert len(texts[doc]) - len(left[doc]) >= len(shared)


def test_columns_that_share_names_with_the_stages_own(make_docs):
    from pyspark.sql import functions as F

    from corpus_pipeline import drop_near_duplicates

    text = "one two three four five six seven eight"
    docs = make_docs([text, text, "something else entirely, said in a few more words"])
    for name in ("found_id", "text_hash", "found", "docs"):
        docs = docs.withColumn(name, F.lit(name))
    rows = drop_near_duplicates(docs.sparkSession, docs, "").collect()
    assert sorted(r.doc_id for r in rows) == [0, 2]
    assert all(r.found_id == "found_id" and r.text_hash == "text_hash" and r.found == "found" for r in rows)
