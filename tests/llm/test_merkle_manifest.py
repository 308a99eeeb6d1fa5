import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyho.llm.merkle_manifest import folded_root, manifest, proof_digests

FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    values = [row[c] for c in FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root and, for each leaf, all digests beside its way to the root."""
    proofs, nodes, members = [""] * len(leaves), list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for at in runs:
            for k in range(at, min(at + 3, len(nodes))):
                beside = "".join(nodes[j] for j in range(at, min(at + 3, len(nodes))) if j != k)
                for i in members[k]:
                    proofs[i] += beside
        nodes, members = [sha("".join(nodes[a:a + 3])) for a in runs], [sum(members[a:a + 3], []) for a in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[s])]) for s in names]
    root, upper = plain_tree([t[0] for t in trees])
    return Counter((key if known else None, leaf, tree[0], root, proof + rest)
                   for s, tree, rest in zip(names, trees, upper, strict=True)
                   for (known, key, leaf), proof in zip(sorted(groups[s]), tree[1], strict=True))


def check(docs):
    found = manifest(docs, FIELDS, "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", proof_digests(F.col("proof")).alias("proof"),
        folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == plain_manifest([r.asDict() for r in docs.collect()])
    assert all(r.folded == r.root for r in found)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 4, 81, 82], [244, 1, 2, 9, 27, 28], [7000, 5]])
def test_trees_of_all_sizes(spark, sizes):
    rows = [(1000 * g + 7 * i % 9973, f"é{g}" if g else None, f"text {i}") for g, n in enumerate(sizes) for i in range(n)]
    check(spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit(1)).withColumn("lo", F.lit(2)))


def test_odd_rows(spark, odd_dir):
    check(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    rows = [(None, None, None), (None, "", ""), (5, "", "a\nb"), (5, "", "a\nb"), (5, "", "c"), (4, "", "c" * 100_000)]
    check(spark.createDataFrame(rows, "doc_id long, source string, text string"))


def test_a_change_shows(spark):
    rows = [(i, "x" if i % 3 else "y", f"line\n{i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("now", F.expr("if(doc_id = 40, 'other', text)"))
    found = manifest(docs, FIELDS, "source", "doc_id", keep=["now", "text"])
    wrong = found.where(folded_root(F.sha2("now", 256), F.col("proof")) == F.col("root"))
    assert wrong.count() == 0
    assert found.where("doc_id = 40").first()["now"] == "other"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest(docs, FIELDS, "source", "doc_id").count() == 0
