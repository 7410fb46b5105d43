"""When products were out of stock, and the sales ordered and lost meanwhile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import line_value, money_sum
from ledgerlens.plans.inventory import stock_history
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

WHITE_SPACE = " \t\n\r\x0b\x0c"


def is_cancelled(status: str = "status") -> Column:
    """Whether an order's status says cancelled, whatever its case and surrounding space."""
    return F.coalesce(F.lower(F.btrim(F.col(status), F.lit(WHITE_SPACE))) == "cancelled", F.lit(False))


def empty_periods(movements: DataFrame) -> DataFrame:
    """Unbroken runs of days without stock: product_id, start_date and end_date.

    Stock only changes on days with movements, so a run starts and ends at one.
    Each task orders one row per product and day.  A run that still lasts has
    no end date.
    """
    by_day = Window.partitionBy("product_id").orderBy("movement_date")
    changes = (
        stock_history(movements).withColumn("empty", F.col("stock") <= 0)
        .withColumn("before", F.lag("empty", 1, False).over(by_day)).filter("empty <> before")
    )
    return (
        changes.withColumn("filled", F.lead("movement_date").over(by_day)).filter("empty")
        .select("product_id", F.col("movement_date").alias("start_date"), F.date_sub("filled", 1).alias("end_date"))
    )


def stockout_periods(movements: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Runs of days without stock, with what customers ordered during each.

    Sales are summed per product and day first.  A day then belongs to the last
    run that started by then, if that lasted so long: one ordered pass per
    product instead of comparing every sale with every run.
    """
    runs = empty_periods(movements).join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    sales = (
        items.join(orders.select(F.col("id").alias("order_id"), "order_date", "status"), "order_id")
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(F.sum("quantity").alias("quantity"), money_sum(line_value()).alias("amount"),
             money_sum(F.when(is_cancelled(), line_value())).alias("lost"))
    )
    none = F.lit(None)
    days = runs.select("product_id", F.col("start_date").alias("day"), F.struct("start_date", "end_date").alias("run"),
                       none.cast("bigint").alias("quantity"), none.cast(MONEY_SUM).alias("amount"),
                       none.cast(MONEY_SUM).alias("lost"))
    days = days.unionByName(sales.withColumn("run", none.cast(days.schema["run"].dataType)))
    so_far = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        days.withColumn("run", F.last("run", True).over(so_far))
        .filter("run.start_date is not null and (run.end_date is null or day <= run.end_date)")
        .groupBy("product_id", "run.start_date", "run.end_date")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("ordered_quantity"),
             F.coalesce(money_sum("amount"), zero).alias("ordered_amount"),
             F.coalesce(money_sum("lost"), zero).alias("lost_amount"))
    )


def stockout_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return stockout_periods(t.current("inventory_movements"), t.current("products"),
                            t.current("sales_orders"), t.current("sales_order_items"))
