"""The ten business reports and the models against independent SQL."""

from __future__ import annotations

import functools

import pytest

from ledgerlens.plans import jobs, models, reports
from ledgerlens.plans.sql import sql_text
from ledgerlens.sources.tables import open_tables
from tests.oracle import assert_same_rows, run_sql

AS_OF = "2025-01-01"

ORDERED = {
    "monthly_gross_profit": reports.monthly_gross_profit_job,
    "top_customers": reports.top_customers_job,
    "best_selling_products": reports.best_selling_products_job,
    "overdue_invoices": functools.partial(reports.overdue_invoices_job, as_of=AS_OF),
    "stock_levels": reports.stock_levels_job,
    "salesperson_performance": reports.salesperson_performance_job,
    "supplier_delivery": reports.supplier_delivery_job,
    "monthly_operational_costs": reports.monthly_operational_costs_job,
    "revenue_by_industry": reports.revenue_by_industry_job,
    "monthly_net_profit": reports.monthly_net_profit_job,
    "product_margin_by_month": reports.product_margin_by_month_job,
}

UNORDERED = {
    "stg_customers": models.stg_customers_job,
    "stg_products": models.stg_products_job,
    "stg_sales": models.stg_sales_job,
    "mart_revenue": models.mart_revenue_job,
    "mart_inventory": models.mart_inventory_job,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_matches_sql_in_order(spark, checked_dir, name):
    df = ORDERED[name](spark, checked_dir)
    cols, want = run_sql(checked_dir, sql_text(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), want, ordered=True)


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_model_matches_sql(spark, checked_dir, name):
    df = UNORDERED[name](spark, checked_dir)
    cols, want = run_sql(checked_dir, sql_text(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), want)


def test_batch_gives_each_report_as_it_is_alone(spark, checked_dir):
    batch = jobs.business_reports(open_tables(spark, checked_dir))
    assert list(batch) == list(jobs.REPORT_NAMES)
    for name, df in batch.items():
        alone = getattr(reports, f"{name}_job")(spark, checked_dir)
        assert df.columns == alone.columns
        assert_same_rows(df.collect(), alone.collect(), ordered=True)


def test_batch_sums_order_lines_once_for_several_reports(spark, sf0001):
    batch = jobs.business_reports(open_tables(spark, sf0001))
    reads = [name for name, df in batch.items()
             if "sales_order_items" in df._jdf.queryExecution().executedPlan().toString()]
    assert reads == ["best_selling_products"]
