import hashlib
import random
from collections import Counter

import pytest

from tallyho.llm.queries import repeated_passages_removed
from tallyho.llm.repeated_passages import remove_repeated_passages
from tallyho.llm.scratch import Scratch


def plain(texts, length):
    """Mark the bytes of every window that occurs twice, window by window."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i in range(len(b)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((bytes(c for c, g in zip(b, gone, strict=True) if not g), spans))
    return out


@pytest.mark.parametrize("length", [64, 100, 400])
def test_equals_marking_every_window(make_docs, length):
    rng = random.Random(length)
    letters = "ab é"
    fresh = lambda n: "".join(rng.choice("abcdefgh éß") for _ in range(n))
    shared = [fresh(n) for n in (length - 1, length, length + 1, length + 17, 3 * length, 50)]
    texts = [None, "", "a" * 3000, "ab" * 700, "".join(rng.choice(letters) for _ in range(500)), shared[4], shared[4]]
    for _ in range(60):
        parts = [rng.choice([fresh(rng.randrange(300)), rng.choice(shared)]) for _ in range(rng.randrange(1, 6))]
        texts.append("".join(parts))
    got = {r.doc_id: (bytes(r.kept), len(r.starts)) for r in remove_repeated_passages(make_docs(texts), length=length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_test_tables(spark, sf001, odd_dir):
    for folder in (odd_dir,):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = docs.collect()
        got = sorted((r.doc_id, bytes(r.kept), len(r.starts)) for r in remove_repeated_passages(docs).collect())
        assert got == sorted((r.doc_id, *p) for r, p in zip(rows, plain([r.text for r in rows], 400), strict=True))


def test_repeated_rows_whole_characters_and_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0
    same = "x" + "é" * 300
    got = remove_repeated_passages(make_docs([same, same, "é" * 300 + "y"], [1, 1, None]), whole_characters=True)
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got.collect()) == [(0, "y"), (1, ""), (1, "")]


def test_short_passages_of_many_words_go_from_the_text(spark, tmp_path):
    rng = random.Random(8)
    new = lambda n, size: " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(size)) for _ in range(n))
    letters, short, fewer, long = new(51, 1), new(55, 4), new(45, 5), new(90, 6)
    texts = [f"{new(70, 6)} {shared} {new(70, 6)}" for shared in (letters, short, fewer, long) for _ in range(2)]
    texts += [None, "", new(200, 5), f"{short} {new(9, 9)} {long}", texts[0], new(1, 500)]
    ids = [*range(12), 0, None]
    spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_passages_removed(spark, str(tmp_path)).collect()
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_spans, r.kept_sha256) for r in rows) == sorted(
        (i or 0, len((t or "").encode()), spans, sha(kept)) for i, t, (kept, spans) in zip(ids, texts, plain(texts, 400), strict=True))
    left = {r.doc_id: r.text for r in rows}
    for i, shared in ((2, short), (3, short), (6, long), (7, long), (11, short), (11, long)):
        assert shared[3:-3] not in left[i] and len(left[i]) <= len(texts[i]) - len(shared)
    assert left[0] == "" and letters not in left[1]
    for i in (4, 5, 9, 10):
        assert left[i] == texts[i]
    assert left[8] == "" and left[None] == texts[-1]


def test_windows_carry_how_often_their_run_occurs(make_docs, monkeypatch):
    plans = []
    store = Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df: plans.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString())) or store(self, df))
    texts = ["a" * 300, "b" + "a" * 300, None, "", "word " * 100]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(make_docs(texts), length=64).collect()}
    assert got == {0: b"", 1: b"b", 2: b"", 3: b"", 4: b""}
    [kinds] = [plan for columns, plan in plans if "shared" in columns]
    assert kinds.count("Join ") == 1 and "run_id" not in kinds.split("Relation")[0]
