"""Booking jobs: load rules applied to the stored tables under a folder.

The single-rule jobs return their rows lazily.  The two booking jobs also
write what they book into a workspace folder: priced or totalled lines are
replaced, and invoices and stock movements are appended as one batch that
a rerun replaces rather than duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import load_rules as rules
from ledgerlens.session import default_workspace
from ledgerlens.sources.schemas import spec
from ledgerlens.sources.sinks import append_batch, path_exists, read_batches
from ledgerlens.sources.tables import open_tables, table_path


def current_rows_job(spark: SparkSession, tables_dir: str,
                     table: str = "sales_orders") -> DataFrame:
    return open_tables(spark, tables_dir).current(table)


def conform_table_job(spark: SparkSession, tables_dir: str, table: str = "customers",
                      load_ts: str = "2025-01-01 00:00:00") -> DataFrame:
    """Conform a batch read with whatever columns and types it carries."""
    batch = spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, table))
    return rules.conform_table(batch, spec(table), load_ts)


def _checkpoints(spark: SparkSession, tables_dir: str) -> str:
    return os.path.join(default_workspace(spark, tables_dir), "checkpoints")


def assign_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New consecutive ids for current operating costs, by load time then id."""
    costs = open_tables(spark, tables_dir).current("operational_costs")
    return rules.assign_ids(costs.select("id", "created_at"), ["created_at", "id"], start=1,
                            checkpoint_fallback=_checkpoints(spark, tables_dir)) \
        .select("id", "new_id")


def line_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.line_totals(open_tables(spark, tables_dir).current("purchase_order_items"))


def price_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.price_order_lines(t.current("sales_order_items"), t.current("products"))


def derive_invoices_job(spark: SparkSession, tables_dir: str, terms_days: int = 30,
                        status: str = "unpaid") -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.derive_invoices(t.current("sales_orders"),
                                 t.current("sales_order_items"),
                                 terms_days=terms_days, status=status,
                                 checkpoint_fallback=_checkpoints(spark, tables_dir))


def derive_payments_job(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    return rules.derive_payments(open_tables(spark, tables_dir).current("invoices"), fraction)


def post_inventory_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.post_inventory_ledger(
        t.current("purchase_orders"), t.current("purchase_order_items"),
        t.current("sales_orders"), t.current("sales_order_items"),
    )


def serviceable_items_job(spark: SparkSession, tables_dir: str, category: str = "machine",
                          limit: int = 40) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return rules.serviceable_items(t.current("sales_order_items"), t.current("products"),
                                   category, limit)


def next_invoice_number(spark: SparkSession, folder: str, batch: str, n_invoices: int) -> int:
    """First number for a batch of ``n_invoices``: its own first number if it is
    replayed and still fits, else one more than the largest stored."""
    if not path_exists(spark, folder):
        return rules.FIRST_INVOICE_NUMBER
    number = F.substring("invoice_number", len(rules.INVOICE_PREFIX) + 1, 20).cast("bigint")
    own = F.col("batch") == batch
    first, last, largest, others = read_batches(spark, folder).agg(
        F.min(F.when(own, number)), F.max(F.when(own, number)), F.max(number),
        F.max(F.when(~own, number))).first()
    if first is not None and (last == largest or n_invoices <= last - first + 1):
        return first
    return max(largest or 0, others or 0, rules.FIRST_INVOICE_NUMBER - 1) + 1


def book_sales_orders(spark: SparkSession, orders: DataFrame, items: DataFrame,
                      products: DataFrame, workspace: str, batch: str = "current",
                      terms_days: int | str = 30, status: str = "unpaid") -> DataFrame:
    """Price lines at list price, invoice each order, post sale_out movements.

    Stores lines, invoices and movements as batch ``batch`` and returns the
    invoices as stored.  A replay replaces what the batch stored before.
    """
    priced = append_batch(rules.price_order_lines(items, products),
                          os.path.join(workspace, "priced_sales_lines"), batch)
    folder = os.path.join(workspace, "invoices")
    n_invoices = priced.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi") \
        .select("order_id").distinct().count()
    invoices = rules.derive_invoices(
        orders, priced, terms_days=terms_days, status=status, amount=F.col("total"),
        first_number=next_invoice_number(spark, folder, batch, n_invoices),
        checkpoint_fallback=os.path.join(workspace, "checkpoints"))
    stored = append_batch(invoices, folder, batch)
    append_batch(rules.sale_movements(orders, priced),
                 os.path.join(workspace, "inventory_movements"), f"{batch}-sales")
    return stored


def book_purchase_orders(spark: SparkSession, purchase_orders: DataFrame, lines: DataFrame,
                         workspace: str, batch: str = "current") -> DataFrame:
    """Total purchase lines and post purchase_in movements on the order date.

    Stores the lines with totals and the movements as batch ``batch`` and
    returns the movements as stored.
    """
    totalled = append_batch(rules.line_totals(lines),
                            os.path.join(workspace, "purchase_lines_with_totals"), batch)
    stored = append_batch(rules.purchase_movements(purchase_orders, totalled),
                          os.path.join(workspace, "inventory_movements"), f"{batch}-purchases")
    return stored.select("line_id", "movement_type", "product_id", "quantity", "reference_id",
                         "movement_date")


def book_sales_orders_job(spark: SparkSession, tables_dir: str,
                          workspace: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    ws = workspace or os.path.join(default_workspace(spark, tables_dir), "booking")
    return book_sales_orders(spark, t.current("sales_orders"), t.current("sales_order_items"),
                             t.current("products"), ws)


def book_purchase_orders_job(spark: SparkSession, tables_dir: str,
                             workspace: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    ws = workspace or os.path.join(default_workspace(spark, tables_dir), "booking")
    return book_purchase_orders(spark, t.current("purchase_orders"),
                                t.current("purchase_order_items"), ws)

