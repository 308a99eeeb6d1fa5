from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyho.operators import recommend as module
from tallyho.operators.recommend import recommend
from tallyho.plans import retail


@pytest.mark.parametrize("block", [50_000, 4])
def test_customers_get_what_people_like_them_buy(spark, monkeypatch, block):
    monkeypatch.setattr(module, "PRODUCT_BLOCK", block)
    # made-up shop: even customers buy products 0-9, odd ones 10-19, each all but two of them
    pairs = [(c, 10 * (c % 2) + p) for c in range(60) for p in range(10) if p not in (c % 10, (c + 3) % 10)]
    pairs += [(100, p) for p in range(20)] + [(None, 1), (1, None)] + pairs[:50]
    rows = recommend(spark.createDataFrame(pairs, "customer long, product long"), k=5, regularisation=0.05).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.customer, r["rank"])):
        found[r.customer].append((r["rank"], r.product, r.score))
    assert set(found) == set(range(60))  # customer 100 has everything
    bought = set(pairs)
    for customer, best in found.items():
        assert [rank for rank, *_ in best] == [1, 2, 3, 4, 5]
        assert not bought & {(customer, product) for _, product, _ in best}
        assert [s for *_, s in best] == sorted((s for *_, s in best), reverse=True)
        assert {product for _, product, _ in best[:2]} == {10 * (customer % 2) + p for p in (customer % 10, (customer + 3) % 10)}


def test_ids_beyond_32_bits(spark):
    far = 10_000_000_000
    # made-up shop: even customers buy products 0-9, odd ones 10-19, each all but one of them
    pairs = [(far * (c % 3) + c, far * (p % 2) + 10 * (c % 2) + p) for c in range(60) for p in range(10) if p != c % 10]
    rows = recommend(spark.createDataFrame(pairs, "customer long, product long"), k=1, regularisation=0.05).collect()
    assert {(r.customer, r.product) for r in rows} == {(far * (c % 3) + c, far * (c % 2) + 10 * (c % 2) + c % 10) for c in range(60)}


@pytest.mark.parametrize("step", [7, 1000])
def test_search_that_ends_early_finds_the_same(step):
    rnd = np.random.default_rng(4)
    # made-up vectors of very different lengths; every third product has an equal one
    vectors = (rnd.normal(size=(200, 4)) * rnd.exponential(size=(200, 1)) ** 3).astype(np.float32)
    vectors[::3] = vectors[1]
    ids, own = np.sort(rnd.choice(10**12, 200, replace=False)), rnd.normal(size=(30, 4)).astype(np.float32)
    own[3] = 0
    bought = [sorted({int(x) for x in rnd.choice(ids, 190 if c == 5 else c)} | {7}) for c in range(30)]
    bought[5] = [int(x) for x in ids[4:]]  # four products are left
    batch = pa.RecordBatch.from_arrays([pa.array(range(30)), pa.array(bought, pa.list_(pa.int64())),
                                        pa.array(own.tolist(), pa.list_(pa.float32()))], ["customer", "bought", "features"])
    found = defaultdict(list)
    for part in module._best_of_block(ids, vectors, 6, step)([batch]):
        for r in part.to_pylist():
            found[r["customer"]].append((r["product"], r["score"]))
    for c in range(30):
        scores = dict(zip(ids.tolist(), (vectors.astype(float) @ own[c].astype(float)).tolist()))
        left = sorted((-round(s, 4), p) for p, s in scores.items() if p not in bought[c])[:6]
        assert len(found[c]) == (4 if c == 5 else 6)
        assert [p for p, _ in found[c]] == [p for _, p in left]
        assert [s for _, s in found[c]] == pytest.approx([-s for s, _ in left], abs=2e-4)


def test_nobody_bought_anything(spark):
    assert recommend(spark.createDataFrame([(None, 1)], "customer long, product long")).count() == 0


def test_later_orders(spark, sf001):
    """Of what customers newly bought afterwards, recommendations find nearly as much as each
    customer's most popular products do."""
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    past = {tuple(r) for r in retail.purchases(table("shop_orders"), table("order_items"), table("products")).collect()}
    later = {tuple(r) for r in retail.purchases(table("recent_orders"), table("recent_order_items"), table("products")).collect()}
    rows = retail.product_recommendations(table("shop_orders"), table("order_items"), table("products")).collect()
    assert {r.cust_id for r in rows} == {c for c, _ in past}
    ours = sum((r.cust_id, r.product_id) in later for r in rows)
    buyers = [p for p, _ in Counter(p for _, p in past).most_common()]
    popular = sum((c, p) in later for c in {c for c, _ in past} for p in [p for p in buyers if (c, p) not in past][:10])
    assert popular > 100 and ours >= 0.7 * popular
