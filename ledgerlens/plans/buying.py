"""How customers buy: retention by cohort and products ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money_sum, month_start
from ledgerlens.plans.reports import lines_per_order
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

# Pairs of products must meet in this many orders to be reported.
MIN_ORDERS = 2


def customer_cohorts(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    Orders are summed per customer and month first; what follows has at most
    one row per customer and month.
    """
    monthly = (
        orders.select(F.col("id").alias("order_id"), "customer_id", month_start("order_date").alias("month"))
        .join(lines_per_order(items).select("order_id", "revenue"), "order_id", "left")
        .groupBy("customer_id", "month").agg(money_sum("revenue").alias("revenue"))
        .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    )
    active = (
        monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("revenue").alias("revenue"))
    )
    last = active.agg(F.max("month")).scalar()
    months = active.filter("month = cohort_month").select(
        "cohort_month", F.col("active_customers").alias("cohort_size"),
        F.posexplode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("months_since", "month"))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "cohort_size",
        F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"),
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"))


def products_bought_together(items: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    Products in too few orders to reach ``min_orders`` leave before lines are
    paired.
    """
    held = (items.filter("quantity > 0 and order_id is not null and product_id is not null")
            .select("order_id", "product_id").distinct())
    n = held.agg(F.count_distinct("order_id")).scalar()
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    held = held.join(counts, "product_id")
    side = lambda s: held.select("order_id", F.col("product_id").alias(f"product_{s}"),
                                 F.col("orders").alias(f"orders_{s}"))
    pairs = (
        side("a").join(side("b"), "order_id").filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_both"), F.first("orders_a").alias("orders_a"),
             F.first("orders_b").alias("orders_b"))
        .filter(F.col("orders_both") >= min_orders)
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn("lift", F.col("orders_both").cast("double") * n / chance).select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", "lift")


# Jobs reading the stored tables under a folder.

def customer_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_cohorts(t.current("customers"), t.current("sales_orders"), t.current("sales_order_items"))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(open_tables(spark, tables_dir).current("sales_order_items"))
