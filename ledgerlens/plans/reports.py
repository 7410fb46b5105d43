"""The ten business reports.

Each report is a pure function of current rows and returns a lazy, ordered
DataFrame.  They follow one plan shape for scale: fact rows are summed per
join key *before* they meet a dimension (lines per order, orders per
customer or employee, movements per product).  Partial aggregation then
collapses hot keys map-side, so a customer or product holding a third of all
lines costs one row per task in the shuffle, and every later join is between
tables with unique keys.  Dimensions are joined without hints: Spark
broadcasts one only when its measured size is under the broadcast threshold
and falls back to a sort-merge join otherwise.  Only ``employees`` is hinted,
because its size is fixed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    days_between,
    exact_mean,
    line_value,
    money_sum,
    month_start,
    stock_status,
)
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

TOP_CUSTOMERS_LIMIT = 10


def books_close_date(orders: DataFrame) -> Column:
    """First day of the month after the latest order: the close of the books.

    Used as the default reporting date, so a report over a stored snapshot
    gives the same answer whatever day it runs.  Computed once, as a scalar
    subquery over a one-row aggregate.
    """
    return orders.agg(
        F.add_months(F.trunc(F.max("order_date"), "month"), 1).alias("as_of")
    ).scalar()


def _as_date(as_of: _dt.date | str | Column | None, orders: DataFrame) -> Column:
    if as_of is None:
        return books_close_date(orders)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def lines_per_order(items: DataFrame) -> DataFrame:
    """Per order id: summed line value and number of lines."""
    return items.groupBy("order_id").agg(
        money_sum(line_value()).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have at least one line, with their value and line count.

    Lines of missing orders and orders without lines drop out.
    """
    return lines_per_order(items).join(
        orders.select(F.col("id").alias("order_id"), "order_date", "customer_id", "employee_id"),
        "order_id",
        "inner",
    )


def monthly_product_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units and revenue per (order month, product id) of lines with an order."""
    o = orders.select(F.col("id").alias("order_id"), month_start("order_date").alias("month"))
    return (
        items.select("order_id", "product_id", "quantity", "unit_price")
        .join(o, "order_id", "inner")
        .groupBy("month", "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            money_sum(line_value()).alias("revenue"),
        )
    )


def monthly_gross_profit(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods sold and gross profit per order month.

    All order statuses count.  Revenue uses each line's stored price; cost
    uses the product's current cost price.
    """
    return (
        monthly_product_sales(orders, items)
        .join(products.select(F.col("id").alias("product_id"), "cost_price"), "product_id", "inner")
        .groupBy("month")
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum(F.col("quantity") * F.col("cost_price")).alias("cogs"),
        )
        .withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM))
        .orderBy("month")
    )


def customer_sales(orders: DataFrame, items: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per customer id: orders with lines, revenue and line count.

    ``totals`` are the order totals, if they are already known.
    """
    totals = order_totals(orders, items) if totals is None else totals
    return totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        money_sum("revenue").alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
    )


def top_customers(orders: DataFrame, items: DataFrame, customers: DataFrame,
                  n: int = TOP_CUSTOMERS_LIMIT, per_customer: DataFrame | None = None) -> DataFrame:
    """The n (company name, industry) pairs with the most revenue.

    Namesakes in one industry merge.  An order belongs to one customer, so
    the distinct orders of a group are the sum of its customers' orders.
    The top-n is planned as a bounded per-task sort (TakeOrderedAndProject).
    ``per_customer`` are the customers' sales, if they are already known.
    """
    per_customer = customer_sales(orders, items) if per_customer is None else per_customer
    return (
        per_customer
        .join(customers.select(F.col("id").alias("customer_id"), "company_name", "industry"),
              "customer_id", "inner")
        .groupBy("company_name", "industry")
        .agg(
            F.sum("n_orders").alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("company_name"), F.asc_nulls_first("industry"))
        .limit(n)
    )


def best_selling_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue of every product sold, by (code, name, category).

    Orders are not looked up, so lines of missing orders count.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"),
        money_sum(line_value()).alias("revenue"),
    )
    return (
        per_product.join(
            products.select(F.col("id").alias("product_id"), "code", "name", "category"),
            "product_id",
            "inner",
        )
        .groupBy("code", "name", "category")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            money_sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "code", "name", "category")
    )


def paid_per_invoice(payments: DataFrame) -> DataFrame:
    """Sum of payments per invoice id, whatever their date."""
    return payments.groupBy("invoice_id").agg(money_sum("amount").alias("paid"))


def overdue_invoices(invoices: DataFrame, orders: DataFrame, customers: DataFrame,
                     payments: DataFrame, as_of: _dt.date | str | Column | None = None) -> DataFrame:
    """Invoices past due, not marked exactly 'paid', with a positive balance.

    ``as_of`` defaults to the close of the books (see ``books_close_date``);
    pass ``F.current_date()`` to report against today.  Payments count
    whatever their date.
    """
    as_of_col = _as_date(as_of, orders)
    due = invoices.filter((F.col("due_date") < as_of_col) & (F.col("status") != "paid")).select(
        F.col("id").alias("invoice_id"), "invoice_number", "order_id", "due_date", "total_amount"
    )
    paid = paid_per_invoice(payments)
    return (
        due.join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id", "inner")
        .join(customers.select(F.col("id").alias("customer_id"), "company_name"),
              "customer_id", "inner")
        .join(paid, "invoice_id", "left")
        .groupBy("company_name", "invoice_number", "due_date", "total_amount")
        .agg(F.coalesce(money_sum("paid"), F.lit(0).cast(MONEY_SUM)).alias("paid"))
        .withColumn("outstanding", (F.col("total_amount") - F.col("paid")).cast(MONEY_SUM))
        .filter(F.col("outstanding") > 0)
        .withColumn("days_overdue", F.datediff(as_of_col, F.col("due_date")))
        .orderBy(F.desc("days_overdue"), "company_name", "invoice_number", "total_amount")
    )


def stock_levels(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Signed stock per (code, name, category, min_stock), lowest first."""
    per_product = movements.groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    return stock_levels_from_totals(per_product, products)


def stock_levels_from_totals(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Stock levels from per-product stock totals (columns product_id, stock)."""
    return (
        per_product.join(
            products.select(F.col("id").alias("product_id"), "code", "name", "category",
                            "min_stock"),
            "product_id",
            "inner",
        )
        .groupBy("code", "name", "category", "min_stock")
        .agg(F.sum("stock").cast("bigint").alias("current_stock"))
        .withColumn("stock_status", stock_status())
        .orderBy("current_stock", "code", "name", "category", "min_stock")
    )


def salesperson_performance(orders: DataFrame, items: DataFrame, employees: DataFrame,
                            totals: DataFrame | None = None) -> DataFrame:
    """Per salesperson name: distinct orders, revenue and mean line value.

    ``totals`` are the order totals, if they are already known.
    """
    totals = order_totals(orders, items) if totals is None else totals
    per_employee = totals.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        money_sum("revenue").alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
    )
    staff = employees.select(F.col("id").alias("employee_id"), "full_name")
    return (
        per_employee.join(staff, "employee_id", "inner")
        .groupBy("full_name")
        .agg(
            F.sum("n_orders").alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
            F.sum("n_lines").alias("n_lines"),
        )
        .select(
            "full_name",
            "total_orders",
            "total_revenue",
            exact_mean(F.col("total_revenue"), F.col("n_lines")).alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), "full_name")
    )


def supplier_delivery(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier name: delivered orders, mean and max delay in days.

    Delays are summed per supplier id first, because supplier volume is
    skewed; a NULL expected date counts as an order but not as a delay.
    """
    delivered = purchase_orders.filter(F.col("actual_delivery").isNotNull()).withColumn(
        "delay", days_between("actual_delivery", "expected_delivery")
    )
    per_supplier = delivered.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("delay").alias("delay_sum"),
        F.count("delay").alias("n_delays"),
        F.max("delay").alias("delay_max"),
    )
    return (
        per_supplier.join(suppliers.select(F.col("id").alias("supplier_id"), "name"),
                          "supplier_id", "inner")
        .groupBy("name")
        .agg(
            F.sum("n_orders").alias("total_orders"),
            F.sum("delay_sum").alias("delay_sum"),
            F.sum("n_delays").alias("n_delays"),
            F.max("delay_max").alias("max_delay_days"),
        )
        .select(
            "name",
            "total_orders",
            F.when(F.col("n_delays") > 0,
                   exact_mean(F.col("delay_sum"), F.col("n_delays"))).alias("avg_delay_days"),
            F.col("max_delay_days").cast("int").alias("max_delay_days"),
        )
        .orderBy(F.desc_nulls_first("avg_delay_days"), "name")
    )


def monthly_costs_by_category(costs: DataFrame) -> DataFrame:
    return costs.groupBy(month_start("cost_date").alias("month"), "category").agg(
        money_sum("amount").alias("total_cost")
    )


def monthly_operational_costs(costs: DataFrame) -> DataFrame:
    """Operating cost per month and category, refunds included."""
    return monthly_costs_by_category(costs).orderBy("month", F.asc_nulls_first("category"))


def revenue_by_industry(orders: DataFrame, items: DataFrame, customers: DataFrame,
                        per_customer: DataFrame | None = None) -> DataFrame:
    """Per industry: buying customers, revenue and mean line value.

    ``per_customer`` are the customers' sales, if they are already known.
    """
    per_customer = customer_sales(orders, items) if per_customer is None else per_customer
    return (
        per_customer
        .join(customers.select(F.col("id").alias("customer_id"), "industry"),
              "customer_id", "inner")
        .groupBy("industry")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            money_sum("revenue").alias("total_revenue"),
            F.sum("n_lines").alias("n_lines"),
        )
        .select(
            "industry",
            "customer_count",
            "total_revenue",
            exact_mean(F.col("total_revenue"), F.col("n_lines")).alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("industry"))
    )


def monthly_net_profit(orders: DataFrame, items: DataFrame, products: DataFrame,
                       costs: DataFrame, gross: DataFrame | None = None) -> DataFrame:
    """Gross profit minus operating costs, for months that have both.

    ``gross`` is the gross profit report, if it is already known.
    """
    gross = monthly_gross_profit(orders, items, products) if gross is None else gross
    spent = costs.groupBy(month_start("cost_date").alias("month")).agg(
        money_sum("amount").alias("total_costs")
    )
    return (
        gross.select("month", "gross_profit").join(spent, "month", "inner")
        .withColumn("net_profit", (F.col("gross_profit") - F.col("total_costs")).cast(MONEY_SUM))
        .orderBy("month")
    )


def product_margin_by_month(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per (order month, product): units, revenue, cost at current cost price,
    margin and margin ratio (margin / revenue, NULL when revenue is 0).

    The product view of the gross profit report: its revenue and cost sum to
    that report's per-month figures.
    """
    return (
        monthly_product_sales(orders, items)
        .join(products.select(F.col("id").alias("product_id"), "code", "cost_price"),
              "product_id", "inner")
        .select(
            "month", "product_id", "code",
            F.col("quantity").cast("bigint").alias("total_quantity"),
            F.col("revenue").alias("revenue"),
            (F.col("quantity") * F.col("cost_price")).cast(MONEY_SUM).alias("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY_SUM))
        .withColumn("margin_ratio", F.when(F.col("revenue") != 0,
                                           exact_mean(F.col("margin"), F.col("revenue"))))
        .orderBy("month", "product_id")
    )


# Jobs reading the stored tables under a folder.

def monthly_gross_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return monthly_gross_profit(
        t.current("sales_orders"), t.current("sales_order_items"), t.current("products")
    )


def top_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return top_customers(
        t.current("sales_orders"), t.current("sales_order_items"), t.current("customers")
    )


def best_selling_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return best_selling_products(t.current("sales_order_items"), t.current("products"))


def overdue_invoices_job(spark: SparkSession, tables_dir: str,
                         as_of: _dt.date | str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return overdue_invoices(
        t.current("invoices"), t.current("sales_orders"), t.current("customers"),
        t.current("payments"), as_of,
    )


def stock_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return stock_levels(t.current("inventory_movements"), t.current("products"))


def salesperson_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return salesperson_performance(
        t.current("sales_orders"), t.current("sales_order_items"), t.current("employees")
    )


def supplier_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return supplier_delivery(t.current("purchase_orders"), t.current("suppliers"))


def monthly_operational_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_operational_costs(open_tables(spark, tables_dir).current("operational_costs"))


def revenue_by_industry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return revenue_by_industry(
        t.current("sales_orders"), t.current("sales_order_items"), t.current("customers")
    )


def monthly_net_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return monthly_net_profit(
        t.current("sales_orders"), t.current("sales_order_items"), t.current("products"),
        t.current("operational_costs"),
    )


def product_margin_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return product_margin_by_month(
        t.current("sales_orders"), t.current("sales_order_items"),
        t.current("products"),
    )
