"""Load rules, data quality checks, receivables and ledger views against SQL."""

from __future__ import annotations

import functools

import pytest

from ledgerlens.plans import (
    booking,
    buying,
    checks,
    inventory,
    jobs,
    purchasing,
    receivables,
    reconciliation,
    service,
)
from ledgerlens.plans.sql import sql_text
from ledgerlens.sources import extract
from tests.oracle import assert_same_rows, run_sql

JOBS = {
    "current_rows": booking.current_rows_job,
    "conform_table": booking.conform_table_job,
    "assign_ids": booking.assign_ids_job,
    "line_totals": booking.line_totals_job,
    "price_order_lines": booking.price_order_lines_job,
    "derive_invoices": booking.derive_invoices_job,
    "serviceable_items": booking.serviceable_items_job,
    "check_not_null": checks.check_not_null_job,
    "check_unique": checks.check_unique_job,
    "check_foreign_keys": checks.check_foreign_keys_job,
    "check_type_bounds": checks.check_type_bounds_job,
    "quality_report": checks.quality_report_job,
    "receivables_aging": functools.partial(receivables.receivables_aging_job, as_of="2025-01-01"),
    "customer_credit_exposure": receivables.customer_credit_exposure_job,
    "invoice_status_audit": receivables.invoice_status_audit_job,
    "invoice_reconciliation": receivables.invoice_reconciliation_job,
    "stock_by_warehouse": inventory.stock_by_warehouse_job,
    "stock_history": inventory.stock_history_job,
    "ledger_reconciliation": inventory.ledger_reconciliation_job,
    "revenue_reconciliation": reconciliation.revenue_reconciliation_job,
    "stock_valuation": inventory.stock_valuation_job,
    "load_raw_tables": jobs.load_raw_tables_job,
    "sql_extract": extract.sql_extract_job,
    "supplier_price_variance": purchasing.supplier_price_variance_job,
    "cost_sales_fifo": purchasing.cost_sales_fifo_job,
    "plan_replenishment": purchasing.plan_replenishment_job,
    "days_sales_outstanding": receivables.days_sales_outstanding_job,
    "customer_statements": receivables.customer_statements_job,
    "site_stock_rollforward": inventory.site_stock_rollforward_job,
    "build_service_history": service.build_service_history_job,
    "warranty_cost_by_product": service.warranty_cost_by_product_job,
    "customer_cohorts": buying.customer_cohorts_job,
    "products_bought_together": buying.products_bought_together_job,
}


def test_booking_jobs_match_sql_and_rerun_safely(spark, sf001, workdir):
    for name, job in (("book_sales_orders", booking.book_sales_orders_job),
                      ("book_purchase_orders", booking.book_purchase_orders_job)):
        first = job(spark, sf001, workspace=workdir).collect()
        again = job(spark, sf001, workspace=workdir)
        cols, want = run_sql(sf001, sql_text(name))
        assert again.columns == cols
        assert_same_rows(first, want)
        assert_same_rows(again.collect(), want)
    ledger = spark.read.parquet(f"{workdir}/inventory_movements")
    assert ledger.count() == ledger.dropDuplicates(["movement_type", "line_id"]).count()
