"""Revenue reconciliation across reports, and estimated counts and quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import days_between, money_sum
from ledgerlens.plans import models, reports
from ledgerlens.plans.reports import order_totals
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import Tables, open_tables

# Relative error target of the distinct-buyer estimate (HyperLogLog++).
BUYERS_RELATIVE_ERROR = 0.01
# Rank accuracy of the delay quantiles: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def revenue_reconciliation(t: Tables) -> DataFrame:
    """Total revenue of each revenue report, and its gap to the gross-profit
    report, which keeps every line that has an order and a product."""
    orders, items = t.current("sales_orders"), t.current("sales_order_items")
    products, customers = t.current("products"), t.current("customers")
    totals = {
        "monthly_gross_profit": reports.monthly_gross_profit(orders, items, products)
        .agg(money_sum("revenue").alias("t")),
        "best_selling_products": reports.best_selling_products(items, products)
        .agg(money_sum("total_revenue").alias("t")),
        "salesperson_performance": reports.salesperson_performance(
            orders, items, t.current("employees")).agg(money_sum("total_revenue").alias("t")),
        "revenue_by_industry": reports.revenue_by_industry(orders, items, customers)
        .agg(money_sum("total_revenue").alias("t")),
        "mart_revenue": models.mart_revenue(
            models.stg_sales(orders, items), models.stg_products(products),
            models.stg_customers(customers)).agg(money_sum("total_revenue").alias("t")),
    }
    rows = reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(name).alias("report_name"),
                   F.coalesce(F.col("t"), F.lit(0).cast(MONEY_SUM)).alias("total_revenue"))
         for name, df in totals.items()],
    )
    base = rows.filter(F.col("report_name") == "monthly_gross_profit").select(
        "total_revenue").scalar()
    return rows.select(
        "report_name",
        "total_revenue",
        (base - F.col("total_revenue")).cast(MONEY_SUM).alias("gap"),
    )


def approx_buyers_by_industry(orders: DataFrame, items: DataFrame, customers: DataFrame,
                              relative_error: float = BUYERS_RELATIVE_ERROR) -> DataFrame:
    """Estimated distinct buying customers per industry (HyperLogLog++).

    Each task keeps a fixed-size sketch per industry, so the cost does not
    grow with the number of distinct customers, and repeats cannot inflate
    the estimate: orders with lines meet their customers and go into the
    sketches as they are, without any grouping by customer.
    """
    sold = orders.join(items, orders["id"] == items["order_id"], "left_semi")
    buyers = sold.select("customer_id").join(
        customers.select(F.col("id").alias("customer_id"), "industry"), "customer_id", "inner")
    return buyers.groupBy("industry").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double")
        .alias("approx_customers")
    )


def supplier_delay_percentiles(purchase_orders: DataFrame, suppliers: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile delivery delay per supplier name.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task, merged after the shuffle; its rank error is 1/accuracy of the group
    size, and it always returns a value present in the group.
    """
    delays = (
        purchase_orders.filter(F.col("actual_delivery").isNotNull()
                               & F.col("expected_delivery").isNotNull())
        .select("supplier_id", days_between("actual_delivery", "expected_delivery").alias("delay"))
        .join(suppliers.select(F.col("id").alias("supplier_id"), "name"), "supplier_id", "inner")
    )
    return delays.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_delays"),
        F.percentile_approx("delay", 0.5, accuracy).cast("int").alias("median_delay"),
        F.percentile_approx("delay", 0.9, accuracy).cast("int").alias("p90_delay"),
    )


# Jobs reading the stored tables under a folder.

def revenue_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reconciliation(open_tables(spark, tables_dir))


def approx_buyers_by_industry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return approx_buyers_by_industry(t.current("sales_orders"),
                                     t.current("sales_order_items"),
                                     t.current("customers"))


def supplier_delay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return supplier_delay_percentiles(t.current("purchase_orders"), t.current("suppliers"))

