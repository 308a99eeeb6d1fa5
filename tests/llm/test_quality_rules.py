import random
import re
from collections import Counter

from tallyho.llm.quality_rules import score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words))


def digest(r):
    return (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)


def test_counts_equal_plain_python(spark, make_docs, odd_dir):
    rng = random.Random(1)
    texts = [None, "", "\n", " \n a", "a\n", "a\na", "a\na\n\n \na ", "é ß x\r\né", "x" * 9, "b " * 3000]
    texts += ["".join(rng.choice(["a ", "b", "é", "\n", "c d e f g h i j ", "# ", "A"]) for _ in range(80)) for _ in range(200)]
    got = {r.doc_id: digest(r) for r in score_quality(make_docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [plain(t) for t in texts]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in score_quality(docs).collect():
        assert digest(r) == plain(texts[r.doc_id])


def test_verdicts_agree_with_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = score_quality(docs).where("not base_failed").select("doc_id", "kept").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.99
    assert sum(bad) / len(bad) < 0.1


def test_empty_table(make_docs):
    assert score_quality(make_docs([])).count() == 0
