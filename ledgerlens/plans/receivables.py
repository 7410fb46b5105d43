"""Receivables: ageing, credit exposure and invoice audits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import line_value, money_sum, month_start
from ledgerlens.operators.running import running_sums
from ledgerlens.plans.reports import overdue_invoices, paid_per_invoice
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

# Age buckets of overdue receivables: (label, first day, last day or None).
AGE_BUCKETS = (("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91+", 91, None))


def _bucket(days: str):
    expr = None
    for label, low, high in AGE_BUCKETS:
        cond = F.col(days) >= low if high is None else F.col(days).between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def receivables_aging(overdue: DataFrame) -> DataFrame:
    """Overdue rows grouped into 30-day age buckets."""
    return (
        overdue.withColumn("bucket", _bucket("days_overdue"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_invoices"),
            money_sum("outstanding").alias("outstanding"),
        )
        .orderBy("bucket")
    )


def customer_credit_exposure(customers: DataFrame, orders: DataFrame, invoices: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Per customer with invoices: invoiced, paid, balance and over-limit flag.

    Payments are summed per invoice and invoices per customer before the
    customer join, so a customer with many invoices is one row there.
    """
    per_invoice = invoices.select(F.col("id").alias("invoice_id"), "order_id", "total_amount") \
        .join(paid_per_invoice(payments), "invoice_id", "left")
    per_customer = (
        per_invoice.join(orders.select(F.col("id").alias("order_id"), "customer_id"),
                         "order_id", "inner")
        .groupBy("customer_id")
        .agg(
            money_sum("total_amount").alias("invoiced"),
            F.coalesce(money_sum("paid"), F.lit(0).cast(MONEY_SUM)).alias("paid"),
        )
    )
    return (
        per_customer.join(
            customers.select(F.col("id").alias("customer_id"), "company_name", "credit_limit"),
            "customer_id", "inner",
        )
        .withColumn("balance", (F.col("invoiced") - F.col("paid")).cast(MONEY_SUM))
        .select(
            "customer_id", "company_name", "credit_limit", "invoiced", "paid", "balance",
            F.coalesce(F.col("balance") > F.col("credit_limit"), F.lit(False)).alias("over_limit"),
        )
    )


def invoice_status_audit(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices whose stored status disagrees with the payments against them."""
    status = F.col("status")
    paid = F.col("paid")
    total = F.col("total_amount")
    issue = (
        F.when(paid > total, "overpaid")
        .when((status == "paid") & (paid < total), "paid_short")
        .when((status == "unpaid") & (paid > 0), "unpaid_with_payments")
        .when((status == "partial") & (paid == total), "partial_settled")
        .when(status.isNull() | ~status.isin("paid", "partial", "unpaid"), "unknown_status")
    )
    return (
        invoices.select(F.col("id").alias("invoice_id"), "invoice_number", "status", "total_amount")
        .join(paid_per_invoice(payments), "invoice_id", "left")
        .withColumn("paid", F.coalesce(paid, F.lit(0).cast(MONEY_SUM)))
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("invoice_id", "invoice_number", "status", "total_amount", "paid", "issue")
    )


def invoice_reconciliation(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Each invoice's stored amount against the current value of its order's lines."""
    lines = items.groupBy("order_id").agg(money_sum(line_value()).alias("lines_amount"))
    return (
        invoices.filter(F.col("order_id").isNotNull())
        .select(F.col("id").alias("invoice_id"), "order_id", "total_amount")
        .join(lines, "order_id", "left")
        .withColumn("lines_amount", F.coalesce("lines_amount", F.lit(0).cast(MONEY_SUM)))
        .withColumn("difference", (F.col("total_amount") - F.col("lines_amount")).cast(MONEY_SUM))
        .select("invoice_id", "order_id", "total_amount", "lines_amount", "difference")
    )


def days_sales_outstanding(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month, receivables at its end against its invoiced sales, in days.

    A payment lowers the receivables from its own month on, or from its
    invoice's month if that is later.  Only monthly totals, one row a month,
    are summed in order.
    """
    issued = invoices.select(F.col("id").alias("invoice_id"), month_start("issue_date").alias("month"), "total_amount")
    invoiced = issued.groupBy("month").agg(money_sum("total_amount").alias("invoiced"))
    paid = (
        payments.join(issued, "invoice_id")
        .groupBy(F.greatest("month", month_start("payment_date")).alias("month"))
        .agg(money_sum("amount").alias("paid"))
    )
    months = invoiced.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast(MONEY_SUM)
    return (
        months.join(invoiced, "month", "left").join(paid, "month", "left")
        .withColumn("invoiced", F.coalesce("invoiced", none))
        .withColumn("receivable", F.sum(F.col("invoiced") - F.coalesce("paid", none)).over(so_far).cast(MONEY_SUM))
        .select("month", "invoiced", "receivable",
                F.when(F.col("invoiced") != 0, F.col("receivable").cast("double") / F.col("invoiced").cast("double")
                       * F.dayofmonth(F.last_day("month"))).alias("dso"))
    )


def customer_statements(orders: DataFrame, customers: DataFrame, invoices: DataFrame,
                        payments: DataFrame) -> DataFrame:
    """Every invoice and payment of each customer in date order with the running balance."""
    owner = orders.select(F.col("id").alias("order_id"), "customer_id").join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    billed = invoices.join(owner, "order_id").select(
        "customer_id", F.lit("invoice").alias("entry_type"), F.col("id").alias("entry_id"),
        F.col("issue_date").alias("entry_date"), F.col("total_amount").cast(MONEY_SUM).alias("amount"))
    paid = payments.join(billed.select("customer_id", F.col("entry_id").alias("invoice_id")), "invoice_id").select(
        "customer_id", F.lit("payment").alias("entry_type"), F.col("id").alias("entry_id"),
        F.col("payment_date").alias("entry_date"), (-F.col("amount")).cast(MONEY_SUM).alias("amount"))
    entries = running_sums(billed.unionByName(paid), "customer_id", "entry_date", ["entry_type", "entry_id"],
                           {"balance": "amount"})
    return entries.select("customer_id", "entry_type", "entry_id", "entry_date", "amount",
                          F.col("balance").cast(MONEY_SUM).alias("balance"))


# Jobs reading the stored tables under a folder.

def receivables_aging_job(spark: SparkSession, tables_dir: str,
                          as_of: _dt.date | str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    overdue = overdue_invoices(t.current("invoices"), t.current("sales_orders"),
                               t.current("customers"), t.current("payments"), as_of)
    return receivables_aging(overdue)


def customer_credit_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_credit_exposure(t.current("customers"), t.current("sales_orders"),
                                    t.current("invoices"), t.current("payments"))


def invoice_status_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return invoice_status_audit(t.current("invoices"), t.current("payments"))


def invoice_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return invoice_reconciliation(t.current("invoices"), t.current("sales_order_items"))


def days_sales_outstanding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return days_sales_outstanding(t.current("invoices"), t.current("payments"))


def customer_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_statements(t.current("sales_orders"), t.current("customers"),
                               t.current("invoices"), t.current("payments"))
