import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyho.llm.packing import pack_documents, plan_sequences


def check(rows, texts, window):
    """Every document can be put together again; sequences have no gaps and little padding."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(docs) == len(texts)
    for i, text in texts.items():
        parts = sorted(docs[i])
        whole = [t for _, ids, _ in parts for t in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(n == len(whole) for _, _, n in parts)
        assert [s for s, _, _ in parts] == [sum(len(p[1]) for p in parts[:k]) for k in range(len(parts))]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    tokens = sum(r.length for r in rows)
    assert len(sequences) * window - tokens <= window + 0.01 * tokens


@pytest.mark.parametrize("window", [64, 4096])
def test_documents_come_back(make_docs, window):
    rng = random.Random(6)
    # made up for this test: marks of the tokenizer, blanks of all kinds, composed letters
    words = ["The", "naïve", "é", "ΣΑΣ", "don't", "42", "<|endoftext|>", " x", "日本語", "🙂", "a b", "x" * 50]
    texts = [None, "", " \n", "a " * 30_000] + ["".join(
        rng.choice(words) + rng.choice([" ", "\n", "\t", "", " "]) for _ in range(int(rng.paretovariate(0.8)) % 5000)) for _ in range(400)]
    check(pack_documents(make_docs(texts), window).collect(), dict(enumerate(texts)), window)


def test_test_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(pack_documents(docs).collect(), {r.doc_id: r.text for r in docs.collect()}, 4096)


def test_plan_places_every_token_once():
    rng = np.random.default_rng(1)
    for top in (3, 50, 5000):
        counts = rng.integers(0, top, 65) * (rng.random(65) < 0.6)
        counts[0] = 0
        length = np.repeat(np.arange(65), counts)
        rank = np.concatenate([np.arange(n) for n in counts]).astype(np.int64)
        place = plan_sequences(counts, 64).places(length, rank)
        order = np.argsort(place)
        gaps = place[order][1:] - (place + length)[order][:-1]
        assert (gaps >= 0).all()
        assert gaps.sum() <= 0.01 * length.sum()


def test_repeated_and_missing_ids(make_docs):
    assert pack_documents(make_docs([])).count() == 0
    rows = pack_documents(make_docs(["a b", "a b", "c"], [5, 5, None])).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (5, 3), (5, 3)]
