"""Recommended products are new to the customer, complete, and bought more often than chance."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.plans import recommending
from ledgerlens.sources.tables import Tables


def bought_until(spark, folder, until):
    t = Tables(spark, folder)
    return recommending.purchases(t.current("customers"), t.current("products"), t.current("sales_orders"),
                                  t.current("sales_order_items"), until)


def by_customer(rows):
    found = {}
    for r in rows:
        found.setdefault(r.customer_id, set()).add(r.product_id)
    return found


def test_later_purchases_follow_recommendations(spark, sf001):
    day = "2024-10-01"
    before = by_customer(bought_until(spark, sf001, day).collect())
    ever = by_customer(bought_until(spark, sf001, None).collect())
    chosen = by_customer(recommending.recommend_products_job(spark, sf001, until=day).collect())
    sold = set().union(*before.values()) - {None}
    hits = expected = 0
    for customer, products in chosen.items():
        later = ever[customer] - before[customer]
        open_ = sold - before[customer]
        hits += len(products & later)
        expected += len(products) * len(later & open_) / len(open_)
    assert hits >= 1.5 * expected > 0


def test_lists_are_complete(spark, checked_dir):
    before = by_customer(bought_until(spark, checked_dir, None).collect())
    sold = set().union(*before.values()) - {None}
    rows = recommending.recommend_products_job(spark, checked_dir, n=7).collect()
    lists = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        lists.setdefault(r.customer_id, []).append(r)
    for customer, products in before.items():
        open_ = sold - products
        got = lists.pop(customer, [])
        assert [r.rank for r in got] == list(range(1, min(7, len(open_)) + 1))
        assert len({r.product_id for r in got} & open_) == len(got)
        assert all(a.score >= b.score for a, b in zip(got, got[1:]))
    assert not lists


@pytest.mark.parametrize("rows, want", [
    ([], set()),
    ([(1, None, 3)], set()),
    ([(1, 5, 1), (2, None, 1)], {(2, 1, 5)}),
    ([(2**40, 2**50, 1), (2, 2**50, 1), (2, 9, 4)], {(2**40, 1, 9)}),
])
def test_few_purchases(spark, rows, want):
    bought = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, times bigint")
    got = recommending.recommend_products(bought).collect()
    assert {(r.customer_id, r.rank, r.product_id) for r in got} == want


def test_best_products_equal_all_pairs(spark, monkeypatch):
    """Also where customers and products fall into several blocks and groups."""
    monkeypatch.setattr(recommending, "CUSTOMERS_TOGETHER", 40)
    monkeypatch.setattr(recommending, "PRODUCTS_TOGETHER", 100)
    monkeypatch.setattr(recommending, "GROUP", 4)
    draw = np.random.default_rng(3)
    users, items = draw.normal(size=(90, 3)).astype("f4"), draw.normal(size=(230, 3)).astype("f4")
    owned = {(u, int(i)) for u in range(0, 90, 2) for i in np.argsort(-items @ users[u])[:u:3]}
    owned |= {(7, i) for i in range(227)}
    table = lambda x: spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id int, features array<float>")
    found = recommending.best_products(table(users), table(items), spark.createDataFrame(sorted(owned), "user int, item int"), 5)
    got = {}
    for r in found.collect():
        assert (r.user, r.item) not in owned
        got.setdefault(r.user, []).append((-r.score, r.item))
    for u in range(90):
        best = [int(i) for i in np.argsort(-items @ users[u]) if (u, int(i)) not in owned][:5]
        assert [i for _, i in sorted(got[u])][:5] == best


def test_few_groups_of_products_are_looked_at(monkeypatch):
    """With ten times the products, a customer meets hardly more of them."""
    draw = np.random.default_rng(4)
    users = draw.normal(size=(200, 3)).astype("f4")
    real, met = np.matmul, []
    monkeypatch.setattr(recommending.np, "matmul", lambda a, b: met.append(a.shape[0] * a.shape[1]) or real(a, b))

    def looked_at(n):
        met.clear()
        groups = recommending.ProductGroups(np.arange(n), draw.normal(size=(n, 3)).astype("f4"), users)
        groups.best(users, np.array([], int), np.array([], int), 5)
        return sum(met)

    assert looked_at(20_000) < 3 * looked_at(2_000)
