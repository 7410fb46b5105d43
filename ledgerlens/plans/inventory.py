"""Stock ledger views: stock per site, daily history and ledger reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money_sum, month_start
from ledgerlens.operators.load_rules import post_inventory_ledger
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

log = logging.getLogger(__name__)

POSTED_TYPES = ("sale_out", "purchase_in")


def stock_by_warehouse(movements: DataFrame) -> DataFrame:
    """Signed stock and movement count per (product, warehouse), all types."""
    return movements.groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity").cast("bigint").alias("stock"),
        F.count(F.lit(1)).alias("movements"),
    )


def stock_history(movements: DataFrame) -> DataFrame:
    """Net change per (product, movement day) and the running stock that day.

    Movements are first summed per product and day (map-side), so the
    running-total window sorts one row per product-day rather than one per
    movement.  The window is partitioned by product; a product with a long
    history is still one ordered pass that Spark spills to disk as needed.
    Late postings count on their movement date.
    """
    daily = movements.groupBy("product_id", "movement_date").agg(
        F.sum("quantity").cast("bigint").alias("day_change")
    )
    running = (
        Window.partitionBy("product_id")
        .orderBy("movement_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("stock", F.sum("day_change").over(running).cast("bigint"))


def ledger_reconciliation(movements: DataFrame, expected: DataFrame) -> DataFrame:
    """Order lines whose stock movements are missing, extra or of the wrong size.

    ``expected`` is the ledger the order lines imply; ``movements`` the
    posted ledger.  Both sides are summed per (type, order, product) before a
    full outer join on those keys.
    """
    keys = ["movement_type", "reference_id", "product_id"]
    posted = (
        movements.filter(F.col("movement_type").isin(*POSTED_TYPES)
                         & F.col("reference_id").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("posted_quantity"))
    )
    wanted = expected.groupBy(*keys).agg(F.sum("quantity").alias("expected_quantity"))
    joined = wanted.join(posted, [wanted[k].eqNullSafe(posted[k]) for k in keys], "full_outer")
    return (
        joined.select(
            *[F.coalesce(wanted[k], posted[k]).alias(k) for k in keys],
            F.coalesce(F.col("expected_quantity"), F.lit(0)).cast("bigint").alias("expected_quantity"),
            F.coalesce(F.col("posted_quantity"), F.lit(0)).cast("bigint").alias("posted_quantity"),
        )
        .withColumn("difference", F.col("posted_quantity") - F.col("expected_quantity"))
        .filter(F.col("difference") != 0)
    )


# Jobs reading the stored tables under a folder.

def stock_by_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_by_warehouse(open_tables(spark, tables_dir).current("inventory_movements"))


def stock_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_history(open_tables(spark, tables_dir).current("inventory_movements"))


def post_inventory_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return post_inventory_ledger(
        t.current("purchase_orders"), t.current("purchase_order_items"),
        t.current("sales_orders"), t.current("sales_order_items"),
    )


def ledger_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ledger_reconciliation(t.current("inventory_movements"),
                                 post_inventory_ledger_job(spark, tables_dir))


def stock_valuation(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Stock on hand per (product, warehouse) valued at the product's current
    cost price.  Movements are summed per (product, warehouse) first, so the
    product join sees one row per site; products without a cost are valued 0.
    Negative stock gives a negative value, flagging oversold items.
    """
    per_site = stock_by_warehouse(movements)
    cost = products.select(F.col("id").alias("product_id"), "code", "cost_price")
    return per_site.join(cost, "product_id", "inner").select(
        "product_id", "code", "warehouse_id", "stock",
        (F.col("stock") * F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(12,2)")))
        .cast("decimal(38,2)").alias("stock_value"),
    )


def stock_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return stock_valuation(t.current("inventory_movements"), t.current("products"))


def site_stock_rollforward(warehouses: DataFrame, movements: DataFrame, products: DataFrame) -> DataFrame:
    """Per warehouse and month, stock value at the start, received, issued and at the end.

    Values use each product's current cost price.  Movements of unknown sites
    form one more group without id and name.  Movements are summed per
    product, site and month before they meet the catalog.
    """
    quantity = F.col("quantity").cast("bigint")
    moved = movements.groupBy("product_id", "warehouse_id", month_start("movement_date").alias("month")).agg(
        F.sum(F.greatest(quantity, F.lit(0))).alias("received"), F.sum(F.greatest(-quantity, F.lit(0))).alias("issued"))
    sites = warehouses.select(F.col("id").alias("site"), F.col("name").alias("warehouse_name"))
    monthly = (
        moved.join(products.select(F.col("id").alias("product_id"), "cost_price"), "product_id")
        .join(sites.select("site"), F.col("warehouse_id") == F.col("site"), "left")
        .groupBy("site", "month")
        .agg(*[money_sum(F.col(c) * F.col("cost_price")).alias(c) for c in ("received", "issued")])
    )
    first, last = monthly.agg(F.min("month")).scalar(), monthly.agg(F.max("month")).scalar()
    unknown = monthly.filter("site is null").select("site", F.lit(None).cast("string").alias("warehouse_name")).distinct()
    calendar = sites.union(unknown).select(
        "*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("at"))
    so_far = Window.partitionBy("warehouse_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast(MONEY_SUM)
    return (
        calendar.withColumnRenamed("site", "warehouse_id")
        .join(monthly, F.col("warehouse_id").eqNullSafe(F.col("site")) & (F.col("at") == F.col("month")), "left")
        .select("warehouse_id", "warehouse_name", F.col("at").alias("month"),
                F.coalesce("received", none).alias("received"), F.coalesce("issued", none).alias("issued"))
        .withColumn("closing", F.sum(F.col("received") - F.col("issued")).over(so_far).cast(MONEY_SUM))
        .select("warehouse_id", "warehouse_name", "month",
                (F.col("closing") - F.col("received") + F.col("issued")).cast(MONEY_SUM).alias("opening"),
                "received", "issued", "closing")
    )


def bad_warehouse_ids(warehouses: DataFrame) -> DataFrame:
    """Ids that are NULL or occur more than once, with their number of rows."""
    return warehouses.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("id is null or n > 1")


def site_stock_rollforward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll-forward; logs a warning for each NULL or repeated warehouse id."""
    t = open_tables(spark, tables_dir)
    for row in bad_warehouse_ids(t.raw("warehouses")).toLocalIterator():
        log.warning("warehouses.id: %s is in %d rows", row["id"], row["n"])
    return site_stock_rollforward(t.current("warehouses"), t.current("inventory_movements"), t.current("products"))
