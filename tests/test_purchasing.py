"""First-in-first-out costs against a plain queue of units."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import purchasing
from tests.oracle import assert_same_rows
from tests.test_plans import physical_plan

ORDERS = "id long, order_date date"
ITEMS = "id long, order_id long, product_id long, quantity int, unit_price decimal(12,2)"


def queue(orders, items):
    """Lines that count, by day, then id."""
    days = {i: day for i, day in orders if day}
    lines = [x for x in items if x[1] in days and x[2] is not None and x[3] and x[3] > 0]
    return sorted(lines, key=lambda x: (days[x[1]], x[0]))


def plain_fifo(sales_orders, sales, purchase_orders, purchases):
    left = {}
    for _, _, product, n, price in queue(purchase_orders, purchases):
        if price is not None:
            left.setdefault(product, []).append([n, price])
    for line, _, product, n, price in queue(sales_orders, sales):
        costed, cost, units = 0, Decimal(0), left.get(product, [])
        while units and costed < n:
            taken = min(n - costed, units[0][0])
            costed, cost = costed + taken, cost + taken * units[0][1]
            units[0][0] -= taken
            if not units[0][0]:
                units.pop(0)
        yield line, product, n, costed, cost, n * (price or 0)


def test_costs_follow_a_plain_queue(spark):
    """Rows are made up: a hot product, lines longer than a block of units, products
    sold out or never bought, and lines without an order, day, product or price."""
    day = lambda k: None if k % 19 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=k * 7 % 60)
    price = lambda k: None if k % 13 == 0 else Decimal(k * 37 % 900) / 4
    orders = [(k, day(k)) for k in range(1, 80)]
    long = 2 * purchasing.UNITS_PER_BLOCK + 17
    sales = [(k, k % 83 or None, None if k % 31 == 0 else 1 if k % 3 else k % 7,
              long if k % 50 == 0 else k % 401 - 2) for k in range(1, 600)]
    sales = [(*x, price(x[0])) for x in sales]
    purchases = [(k, k % 81, 1 if k % 2 else k % 5, purchasing.UNITS_PER_BLOCK if k % 40 == 0 else k % 150, price(k + 5))
                 for k in range(1, 900)]
    frames = [spark.createDataFrame(rows, kind) for rows, kind in (
        (orders, ORDERS), (sales, ITEMS), (orders, ORDERS), (purchases, ITEMS))]
    want = list(plain_fifo(orders, sales, orders, purchases))
    assert {w[3] == w[2] for w in want} == {True, False} and max(w[3] for w in want) > purchasing.UNITS_PER_BLOCK
    assert_same_rows(purchasing.cost_sales_fifo(*frames).collect(), want)
    nothing = [frames[0], frames[1].limit(0), frames[2], frames[3]]
    assert purchasing.cost_sales_fifo(*nothing).collect() == []


def test_lines_meet_their_orders_once(spark, sf001):
    plan = physical_plan(purchasing.cost_sales_fifo_job(spark, sf001))
    # Purchases and sales are each read for their days' sums and for their lines.
    assert plan.count("FileScan") == 4
    assert "sales_order_items" not in plan
