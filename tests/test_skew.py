"""Hot keys and copy groups: one customer with a third of all orders, one
product with a third of all lines, and one line copied into a third of the
line table.  Results are checked against plain Python over the same rows.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.plans import reports
from ledgerlens.sources.tables import current_rows
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    orders, items = [], []
    line_id = 0
    for oid in range(1, 601):
        customer = 1 if oid % 3 == 0 else 2 + oid % 50
        orders.append((oid, dt.date(2024, 1 + oid % 12, 1 + oid % 27), customer, 1 + oid % 7,
                       "delivered", None, dt.datetime(2024, 1, 1)))
        for k in range(3):
            line_id += 1
            product = 1 if (oid + k) % 3 == 0 else 2 + (oid + k) % 20
            price = None if line_id % 97 == 0 else Decimal(f"{10 + line_id % 90}.25")
            items.append((line_id, oid, product, 1 + line_id % 5, price))
    # One line copied until the copies are a third of the line table.
    items += [items[0]] * (len(items) // 2)
    # An order re-sent later with a new status.
    orders.append((7, dt.date(2024, 8, 8), 1, 1, "cancelled", None, dt.datetime(2024, 2, 1)))
    customers = [(c, f"Company {c % 40}", "mining" if c % 2 else None, dt.datetime(2023, 1, 1))
                 for c in range(1, 60)]
    products = [(p, Decimal(f"{p}.50"), dt.datetime(2023, 1, 1)) for p in range(1, 30)]
    return {
        "orders": spark.createDataFrame(
            orders, "id long, order_date date, customer_id long, employee_id long, status string, "
                    "notes string, created_at timestamp_ntz"),
        "items": spark.createDataFrame(
            items, "id long, order_id long, product_id long, quantity int, "
                   "unit_price decimal(12,2)").repartition(7),
        "customers": spark.createDataFrame(
            customers, "id long, company_name string, industry string, created_at timestamp_ntz"),
        "products": spark.createDataFrame(
            products, "id long, cost_price decimal(12,2), created_at timestamp_ntz"),
        "raw_items": items, "raw_orders": orders, "raw_customers": customers,
        "raw_products": products,
    }


def _current(rows, versioned):
    latest = {}
    for r in rows:
        if r[0] not in latest or (versioned and r[-1] > latest[r[0]][-1]):
            latest[r[0]] = r
    return latest


def test_top_customers_under_skew(spark, skewed):
    orders = _current(skewed["raw_orders"], True)
    items = _current(skewed["raw_items"], False)
    customers = _current(skewed["raw_customers"], True)
    revenue, order_ids = defaultdict(Decimal), defaultdict(set)
    for lid, oid, pid, q, price in items.values():
        if oid in orders and orders[oid][2] in customers:
            c = customers[orders[oid][2]]
            revenue[(c[1], c[2])] += q * (price or Decimal(0))
            order_ids[(c[1], c[2])].add(oid)
    want = sorted(((k[0], k[1], len(order_ids[k]), v) for k, v in revenue.items()),
                  key=lambda r: (-r[3], r[0], (r[1] is not None, r[1] or "")))[:10]
    got = reports.top_customers(current_rows(skewed["orders"]), current_rows(skewed["items"]),
                                current_rows(skewed["customers"])).collect()
    assert_same_rows(got, want, ordered=True)


def test_monthly_gross_profit_under_skew(spark, skewed):
    orders = _current(skewed["raw_orders"], True)
    items = _current(skewed["raw_items"], False)
    products = _current(skewed["raw_products"], True)
    rev, cogs = defaultdict(Decimal), defaultdict(Decimal)
    for lid, oid, pid, q, price in items.values():
        if oid in orders and pid in products:
            month = orders[oid][1].replace(day=1)
            rev[month] += q * (price or Decimal(0))
            cogs[month] += q * products[pid][1]
    want = [(m, rev[m], cogs[m], rev[m] - cogs[m]) for m in sorted(rev)]
    got = reports.monthly_gross_profit(current_rows(skewed["orders"]),
                                       current_rows(skewed["items"]),
                                       current_rows(skewed["products"])).collect()
    assert_same_rows(got, want, ordered=True)
