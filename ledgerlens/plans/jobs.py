"""Batch jobs: loading raw extracts, publishing models, running reports."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import models, reports
from ledgerlens.session import default_workspace, stored
from ledgerlens.sources.loader import load_raw_tables
from ledgerlens.sources.sinks import publish_views, replace_table
from ledgerlens.sources.tables import Snapshot, Tables, open_tables

MODEL_NAMES = ("stg_customers", "stg_products", "stg_sales", "mart_revenue", "mart_inventory")
# Tables the ten reports read.
REPORT_INPUTS = (
    "customers", "products", "employees", "suppliers", "sales_orders", "sales_order_items",
    "invoices", "payments", "purchase_orders", "inventory_movements", "operational_costs",
)
REPORT_NAMES = (
    "monthly_gross_profit", "top_customers", "best_selling_products", "overdue_invoices",
    "stock_levels", "salesperson_performance", "supplier_delivery", "monthly_operational_costs",
    "revenue_by_industry", "monthly_net_profit",
)


def load_raw_tables_job(spark: SparkSession, tables_dir: str, store: str | None = None,
                        load_ts: str | None = None) -> DataFrame:
    """Load the raw extracts under ``tables_dir`` into ``store``.

    Without ``store`` a new store folder is made in the workspace, so the
    call is a first load; pass the same ``store`` again to resume or rerun.
    """
    target = store or os.path.join(default_workspace(spark, tables_dir), "store",
                                   uuid.uuid4().hex)
    return load_raw_tables(spark, tables_dir, target, load_ts)


def build_models(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Build the staging models and marts (marts from the staging models) and
    publish all five under their names, replacing earlier versions."""
    customers = models.stg_customers(t.current("customers"))
    products = models.stg_products(t.current("products"))
    sales = models.stg_sales(t.current("sales_orders"),
                             t.current("sales_order_items"))
    built = {
        "stg_customers": customers,
        "stg_products": products,
        "stg_sales": sales,
    }
    counts = publish_views(spark, built, folder)
    # The marts read the published staging models, not the raw tables.
    staged = {name: spark.table(name) for name in built}
    marts = {
        "mart_revenue": models.mart_revenue(staged["stg_sales"], staged["stg_products"],
                                            staged["stg_customers"]),
        "mart_inventory": models.mart_inventory(t.current("inventory_movements"),
                                                staged["stg_products"]),
    }
    counts.update(publish_views(spark, marts, folder))
    return spark.createDataFrame([(n, counts[n]) for n in MODEL_NAMES],
                                 "model_name string, row_count bigint")


def build_models_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    target = folder or os.path.join(default_workspace(spark, tables_dir), "models")
    return build_models(spark, open_tables(spark, tables_dir), target)


def business_reports(t: Tables, as_of: _dt.date | str | Column | None = None) -> dict[str, DataFrame]:
    """The ten reports over one snapshot of the tables and one as_of date.

    Orders meet their lines twice: for the gross profit per month, and for the
    order totals that the customer, industry and salesperson reports add up.
    What several reports need is stored.
    """
    orders, items = t.current("sales_orders"), t.current("sales_order_items")
    products, customers = t.current("products"), t.current("customers")
    if as_of is None:
        close = t.spark.range(1).select(reports.books_close_date(orders)).first()[0]
        as_of = F.lit(close).cast("date")
    gross = stored(reports.monthly_gross_profit(orders, items, products), "monthly-gross-profit")
    totals = stored(reports.order_totals(orders, items).select(
        "customer_id", "employee_id", "revenue", "n_lines"), "order-totals")
    per_customer = stored(reports.customer_sales(orders, items, totals), "customer-sales")
    return {
        "monthly_gross_profit": gross.orderBy("month"),
        "top_customers": reports.top_customers(orders, items, customers, per_customer=per_customer),
        "best_selling_products": reports.best_selling_products(items, products),
        "overdue_invoices": reports.overdue_invoices(
            t.current("invoices"), orders, customers, t.current("payments"), as_of),
        "stock_levels": reports.stock_levels(t.current("inventory_movements"), products),
        "salesperson_performance": reports.salesperson_performance(
            orders, items, t.current("employees"), totals),
        "supplier_delivery": reports.supplier_delivery(
            t.current("purchase_orders"), t.current("suppliers")),
        "monthly_operational_costs": reports.monthly_operational_costs(
            t.current("operational_costs")),
        "revenue_by_industry": reports.revenue_by_industry(orders, items, customers, per_customer),
        "monthly_net_profit": reports.monthly_net_profit(
            orders, items, products, t.current("operational_costs"), gross),
    }


def run_business_reports(spark: SparkSession, t: Tables, folder: str,
                         as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Write each report to ``folder/<report>``, replacing the previous run.

    All ten reports read one snapshot of the current rows, written once under
    ``folder/_snapshot``.  Reports are written from their sorted plans:
    range-partitioned part files in name order hold the rows in the report's
    order.  Returns each report's row count, read back from what was written.
    """
    snapshot = Snapshot(spark, t.tables_dir, os.path.join(folder, "_snapshot"),
                        list(REPORT_INPUTS))
    counts = []
    for name, df in business_reports(snapshot, as_of).items():
        written = replace_table(df, os.path.join(folder, name))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def run_business_reports_job(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             as_of: _dt.date | str | None = None) -> DataFrame:
    target = folder or os.path.join(default_workspace(spark, tables_dir), "reports")
    return run_business_reports(spark, open_tables(spark, tables_dir), target, as_of)
