import random
import zlib
from collections import defaultdict

import pytest

from tallyho.llm.sharding import shard_by_size


def check(rows, texts, shards):
    """Sizes, checksums, gapless slots, and shards that differ by no more than a large row."""
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (i is not None, i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(r.size for r in rows) / shards
    assert all(abs(size[i] - mean) <= max(r.size for r in rows) for i in range(shards))


@pytest.mark.parametrize("kind", ["own ids", "one hot id", "no ids"])
def test_sizes_are_equal(make_docs, kind):
    rng = random.Random(5)
    texts = [None, "", "é" * 9000] + ["x" * int(rng.paretovariate(1)) for _ in range(3000)]
    ids = {"own ids": list(range(len(texts))), "no ids": [None] * len(texts),
           "one hot id": [7 if i % 3 else i for i in range(len(texts))]}[kind]
    check(shard_by_size(make_docs(texts, ids), 5).collect(), list(zip(ids, texts, strict=True)), 5)


def test_test_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    check(shard_by_size(docs, 24).collect(), [(r.doc_id, r.text) for r in docs.collect()], 24)


def test_few_rows(make_docs):
    assert shard_by_size(make_docs([]), 24).count() == 0
    assert shard_by_size(make_docs(["a"]), 24).count() == 1
