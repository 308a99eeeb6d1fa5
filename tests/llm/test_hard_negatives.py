import random

import numpy as np
import pytest

from tallyho.llm import hard_negatives as module
from tallyho.llm.hard_negatives import Residues, exact_products, hard_negatives

SCHEMA = "id long, label int, vector array<long>"


def plain(rows, positives=5, negatives=3):
    """Every anchor (ids divisible by 5) against every row, in Python integers."""
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = set()
    for i, label, vector in rows:
        if i % 5:
            continue
        score = {r: sum(a * b for a, b in zip(vector, r[2], strict=False)) for r in map(lambda r: (r[0], r[1], tuple(r[2])), rows)}
        order = sorted(score, key=lambda r: (-score[r], r[0]))
        for near in [r for r in order if r[1] == label and r[0] != i][:positives]:
            hard = [r for r in order if r[1] != label and 50 * score[near] <= 100 * score[r] <= 95 * score[near]]
            out |= {(i, near[0], k, r[0], score[near], score[r]) for k, r in enumerate(hard[:negatives], 1)}
    return out


def found(df, **options):
    rows = hard_negatives(df, df["id"] % 5 == 0, **options).collect()
    assert len(set(map(tuple, rows))) == len(rows)
    return set(map(tuple, rows))


@pytest.mark.parametrize("most", [3, 200, 2_000_000])
def test_products_are_exact(most):
    rng = np.random.default_rng(most)
    left, right = (rng.integers(-most, most + 1, (40, 70)) for _ in range(2))
    left[0], right[0], right[1] = most, most, -most
    assert (exact_products(Residues(left), Residues(right)) == left @ right.T).all()


@pytest.mark.parametrize("block", [8192, 20])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", block)
    rng = random.Random(4)
    rows = [(i, rng.randrange(4), [rng.randrange(-9, 20) for _ in range(6)]) for i in range(400)]
    rows += [(i, rng.randrange(4), [5, 5, 5, 5, 5, 5]) for i in range(400, 700)]  # many ties
    rows += [(705, None, [1]), (None, 1, [1]), (710, 1, None), (715, 1, [1, None]), (720, 1, []), (725, 2, [7])]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = plain(rows)
    assert len(expected) > 500
    assert found(df) == expected


def test_few_rows(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == set()
    assert found(spark.createDataFrame([(5, 1, [2])], SCHEMA)) == set()
    rows = [(5, 1, [10]), (6, 1, [10]), (7, 2, [9]), (8, 2, [10])]
    assert found(spark.createDataFrame(rows, SCHEMA)) == {(5, 6, 1, 7, 100, 90)}


def test_huge_numbers_are_an_error():
    with pytest.raises(ValueError):
        exact_products(Residues(np.array([[1 << 30]])), Residues(np.array([[1 << 30]])))
