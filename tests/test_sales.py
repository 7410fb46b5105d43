"""Stockouts and sales analyses against SQL, and smoothing against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import demand, sales, stockouts
from ledgerlens.plans.sql import sql_text
from tests.oracle import assert_same_rows, run_sql

JOBS = {
    "stockout_periods": stockouts.stockout_periods_job,
    "sales_by_all_levels": sales.sales_by_all_levels_job,
    "revenue_bridge": lambda spark, folder: sales.revenue_bridge_job(spark, folder, 2024),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, checked_dir, name):
    df = JOBS[name](spark, checked_dir)
    cols, want = run_sql(checked_dir, sql_text(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), want)


def test_lines_are_not_copied_for_every_level(spark, sf001, capsys):
    sales.sales_by_all_levels_job(spark, sf001).explain()
    copies = [line.count("], [") for line in capsys.readouterr().out.splitlines() if "Expand [[" in line]
    assert copies and max(copies) <= 4


def test_effects_add_up_to_the_change(spark, sf001):
    rows = sales.revenue_bridge_job(spark, sf001)
    effects = F.col("volume_effect") + F.col("price_effect") + F.col("range_effect")
    assert rows.filter(effects != F.col("revenue_after") - F.col("revenue_before")).isEmpty()


def test_seasonal_forecast_equals_a_plain_loop(spark, checked_dir):
    units = defaultdict(int)
    for r in demand.demand_monthly_job(spark, checked_dir).collect():
        units[r.product_id, r.month.year * 12 + r.month.month - 1] += r.total_quantity
    last = max(month for _, month in units)
    want = []
    for product in {p for p, _ in units}:
        first = min(month for p, month in units if p == product)
        series = [units.get((product, month), 0) for month in range(first, last + 1)]
        if len(series) < 12:
            continue
        level, trend = sum(series[:12]) / 12, 0.0
        season = [y - level for y in series[:12]]
        for y in series[12:]:
            s, old = season[-12], level
            level = 0.2 * (y - s) + 0.8 * (level + trend)
            trend = 0.05 * (level - old) + 0.95 * trend
            season.append(0.2 * (y - level) + 0.8 * s)
        for h in range(1, 13):
            s = season[h - 13]
            year, month = divmod(last + h, 12)
            want.append((product, dt.date(year, month + 1, 1), level, trend, s, max(0.0, level + h * trend + s)))
    assert_same_rows(sales.seasonal_forecast_job(spark, checked_dir).collect(), want)
