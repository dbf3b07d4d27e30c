"""Recommended products. All purchases are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import recommendations

SALES = "sls_ord_num string, sls_cust_id bigint, sls_prd_key string"


def test_customers_get_unbought_products_of_their_own_taste(spark):
    """Even customers buy tents, odd ones bikes; customer 1000 has nearly everything."""
    tastes = [[f"{kind}-{i}" for i in range(12)] for kind in ("tent", "bike")]
    bought = {c: {tastes[c % 2][(c // 2 + 5 * k) % 12] for k in range(6)} for c in range(60)}
    bought[1000] = {*tastes[0], *tastes[1]} - {"tent-3", "bike-4"}
    lines = [(f"o{c}", c, p) for c, found in bought.items() for p in sorted(found)]
    odd = [("x", None, "tent-1"), ("y", 5, None), ("z", 5, "no longer sold"), lines[0], lines[0]]
    sales = spark.createDataFrame(lines + odd, SALES)
    products = spark.createDataFrame([(p,) for t in tastes for p in t] + [("tent-1",), (None,)], "product_number string")

    got = defaultdict(list)
    for r in recommendations.recommend(recommendations.purchases(sales, products)).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append(r)
    assert set(got) == set(bought)
    for customer, rows in got.items():
        names = [r.product_number for r in rows]
        assert len(set(names)) == len(names) and not set(names) & bought[customer]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        if customer != 1000:
            assert len(names) == 5 and set(names) <= set(tastes[customer % 2])
    assert {r.product_number for r in got[1000]} == {"tent-3", "bike-4"}


def test_no_purchases_give_no_recommendations(spark):
    products = spark.createDataFrame([("a",)], "product_number string")
    assert recommendations.recommend(
        recommendations.purchases(spark.createDataFrame([], SALES), products)
    ).collect() == []


@pytest.mark.parametrize("count", [1, 3, 40, 3000])
def test_the_best_products_are_those_of_a_full_comparison(count):
    rng = np.random.default_rng(count)
    tastes, products = rng.normal(size=(150, 4)), rng.normal(size=(count, 4))
    bought = [rng.permutation(count)[: rng.integers(0, count + 1)] for _ in tastes]
    rows, scores = recommendations.best_new(tastes, bought, products, 5)
    for taste, known, row, score in zip(tastes, bought, rows, scores, strict=True):
        every = products @ taste
        new = sorted(set(range(count)) - set(known.tolist()), key=lambda p: -every[p])[:5]
        assert row[score > -np.inf].tolist() == new
        assert np.allclose(score[: len(new)], every[new])


def test_products_in_pieces_give_the_same_and_no_customer_meets_all_products(spark, monkeypatch):
    rng = np.random.default_rng(3)
    pairs = {(int(c), int(p)) for c, p in zip(rng.integers(0, 80, 900), rng.integers(0, 60, 900), strict=True)}
    sales = spark.createDataFrame([(f"o{c}-{p}", c, f"p{p}") for c, p in sorted(pairs)], SALES)
    products = spark.createDataFrame([(f"p{p}",) for p in range(60)], "product_number string")
    bought = recommendations.purchases(sales, products)

    whole = recommendations.recommend(bought)
    plan = whole._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    monkeypatch.setattr(recommendations, "PRODUCTS_AT_ONCE", 25)
    monkeypatch.setattr(recommendations, "CUSTOMERS_AT_ONCE", 30)
    pieces = recommendations.recommend(bought)
    columns = ("customer_id", "rank", "product_number")
    assert sorted(whole.select(*columns).collect()) == sorted(pieces.select(*columns).collect())
