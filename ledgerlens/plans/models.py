"""Staging models and marts.

Staging models clean one source each; marts aggregate the staging models for
reporting.  Every function takes current rows (see ``current_rows``) and
returns a lazy DataFrame; nothing is computed until a caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    line_total,
    line_value,
    money_sum,
    month_start,
    stock_status,
)
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables


def stg_customers(customers: DataFrame) -> DataFrame:
    """Active customers without contact fields; creation time cut to a date."""
    return customers.filter(F.col("is_active")).select(
        F.col("id").alias("customer_id"),
        "company_name",
        "industry",
        "city",
        "country",
        "credit_limit",
        "is_active",
        F.to_date("created_at").alias("created_date"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Active products; margin is list price minus cost price (an amount)."""
    return products.filter(F.col("is_active")).select(
        F.col("id").alias("product_id"),
        F.col("code").alias("product_code"),
        F.col("name").alias("product_name"),
        "category",
        "unit_price",
        "cost_price",
        (F.col("unit_price") - F.col("cost_price")).alias("margin"),
        "min_stock",
        "is_active",
    )


def stg_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales fact at line grain: each line with its order's header fields.

    Lines whose order is missing drop out; no status or active filter.
    Orders are unique per id, so this join has no hot key.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "order_date", "customer_id", "employee_id", "status"
    )
    i = items.select(
        F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "unit_price"
    )
    return i.join(o, "order_id", "inner").select(
        "item_id",
        "order_id",
        "order_date",
        "customer_id",
        "employee_id",
        "product_id",
        "quantity",
        "unit_price",
        line_total().alias("total"),
        "status",
    )


def mart_revenue(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Quantity, revenue, cost and gross profit by month, industry, category
    and product name, over active products and customers.

    ``sales``, ``products`` and ``customers`` are the staging models.  Lines
    are first summed per (month, customer, product) so the joins with the two
    dimensions see one row per group instead of one per line; a customer or
    product that holds a large share of all lines is collapsed map-side
    before any shuffle.  Cost is the product's current cost times the summed
    quantity, which equals the sum of per-line costs exactly.
    """
    per_customer_product = sales.groupBy(
        month_start("order_date").alias("month"), "customer_id", "product_id"
    ).agg(
        F.sum("quantity").alias("quantity"),
        money_sum(line_value()).alias("revenue"),
    )
    with_industry = (
        per_customer_product.join(
            customers.select("customer_id", "industry"), "customer_id", "inner"
        )
        .groupBy("month", "industry", "product_id")
        .agg(F.sum("quantity").alias("quantity"), money_sum("revenue").alias("revenue"))
    )
    return (
        with_industry.join(
            products.select("product_id", "category", "product_name", "cost_price"),
            "product_id",
            "inner",
        )
        .groupBy("month", "industry", "category", "product_name")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            money_sum("revenue").alias("total_revenue"),
            money_sum(F.col("quantity") * F.col("cost_price")).alias("total_cost"),
        )
        .withColumn(
            "gross_profit", (F.col("total_revenue") - F.col("total_cost")).cast(MONEY_SUM)
        )
    )


def stock_per_product(movements: DataFrame) -> DataFrame:
    """Signed stock per product over all warehouses and movement types.

    Summing before any join keeps the hottest product to one row.
    """
    return movements.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("current_stock")
    )


def mart_inventory(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Current stock and status of each active product that has movements.

    ``products`` is the staging model; ``movements`` the current ledger.
    """
    return (
        stock_per_product(movements)
        .join(products, "product_id", "inner")
        .select(
            "product_id",
            "product_code",
            "product_name",
            "category",
            "min_stock",
            "current_stock",
            stock_status().alias("stock_status"),
        )
    )


# Jobs reading the stored tables under a folder.

def stg_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_customers(open_tables(spark, tables_dir).current("customers"))


def stg_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_products(open_tables(spark, tables_dir).current("products"))


def stg_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return stg_sales(t.current("sales_orders"), t.current("sales_order_items"))


def mart_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return mart_revenue(
        stg_sales(t.current("sales_orders"), t.current("sales_order_items")),
        stg_products(t.current("products")),
        stg_customers(t.current("customers")),
    )


def mart_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return mart_inventory(
        t.current("inventory_movements"), stg_products(t.current("products"))
    )
