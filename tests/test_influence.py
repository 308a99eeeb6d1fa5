import random

import numpy as np
import pytest

from tallyho.operators import influence as module
from tallyho.operators.influence import link_influence
from tallyho.plans.posts import author_influence


def solve(nodes, links):
    """The same equations as one linear system."""
    at = {n: i for i, n in enumerate(sorted(nodes))}
    matrix = np.zeros((len(at), len(at)))
    for source, target in links:
        matrix[at[target], at[source]] = 1
    out = matrix.sum(axis=0)
    matrix = np.where(out > 0, matrix / np.maximum(out, 1), 1 / len(at))
    exact = np.linalg.solve(np.eye(len(at)) - 0.85 * matrix, np.full(len(at), 0.15 / len(at)))
    return {n: (sum(t == n for _, t in links), exact[i]) for n, i in at.items()}


def check(rows, want):
    assert {r[0] for r in rows} == set(want) and len(rows) == len(want)
    for name, linked_by, influence in rows:
        assert linked_by == want[name][0]
        assert influence == pytest.approx(want[name][1], rel=1e-3)


def test_equals_a_linear_system(spark):
    rnd = random.Random(6)
    nodes = [f"n{i}" for i in range(60)]
    links = {(rnd.choice(nodes[:40]), rnd.choice(nodes[:3] if i % 2 else nodes)) for i in range(200)}
    links |= {("n50", "n51"), ("n51", "n50")}  # a pair apart, which changes last
    links = {(a, b) for a, b in links if a != b}
    rows = [*links, *links, ("n1", "n1"), ("n1", "nobody"), ("nobody", "n2"), (None, "n1"), ("n1", None)]
    found = link_influence(spark.createDataFrame([(n,) for n in nodes * 2] + [(None,)], "node string"),
                           spark.createDataFrame(rows, "source string, target string"))
    check([tuple(r) for r in found.collect()], solve(nodes, links))


def test_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans, real = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df: plans.append(df._jdf.queryExecution().toString()) or real(df))
    link_influence(spark.createDataFrame([("a",), ("b",), ("c",)], "node string"),
                   spark.createDataFrame([("a", "b"), ("b", "c")], "source string, target string"))
    rounds = [plan for plan in plans if "previous" in plan]
    assert len(rounds) > 5 and not any("Broadcast" in plan for plan in rounds)


def test_posts(spark, odd_dir):
    posts = spark.read.parquet(f"{odd_dir}/posts.parquet")
    rows = posts.select("author_handle", "text").collect()
    nodes = {r.author_handle for r in rows if r.author_handle is not None}
    links = {(r.author_handle, word) for r in rows for word in (r.text or "").split(" ")
             if r.author_handle in nodes and word in nodes and word != r.author_handle}
    assert len(links) > 50
    check([tuple(r) for r in author_influence(posts).collect()], solve(nodes, links))


def test_no_posts(spark):
    assert author_influence(spark.createDataFrame([], "author_handle string, text string")).count() == 0
