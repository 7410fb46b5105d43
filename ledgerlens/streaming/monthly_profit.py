"""Monthly gross profit kept current from a stream of sales lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import line_value, month_start
from ledgerlens.session import default_workspace
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import open_tables
from ledgerlens.streaming.publish import publish_version, read_published
from ledgerlens.streaming.sources import stream_table


def start_monthly_gross_profit(items: DataFrame, orders: DataFrame, products: DataFrame,
                               checkpoint: str, output: str,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream: lines de-duplicated by id, joined with their order's
    month and product's cost (stream-static joins), summed per month.

    Monthly sums are streaming state (one row per month); lines of old
    months update those months.  Each micro-batch publishes the full monthly
    table as a new version of ``output`` (see ``publish``).
    """
    heads = orders.select(F.col("id").alias("order_id"), month_start("order_date").alias("month"))
    costs = products.select(F.col("id").alias("product_id"), "cost_price")
    monthly = (
        items.dropDuplicates(["id"])
        .join(heads, "order_id", "inner")
        .join(costs, "product_id", "inner")
        .groupBy("month")
        .agg(
            F.sum(line_value()).cast(MONEY_SUM).alias("revenue"),
            F.sum(F.col("quantity") * F.col("cost_price")).cast(MONEY_SUM).alias("cogs"),
        )
    )

    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.withColumn(
            "gross_profit", (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM))
        publish_version(snapshot, output, batch_id, written)

    writer = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_monthly_gross_profit(spark: SparkSession, items_location: str, tables_dir: str,
                                folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over what has arrived and return the published table."""
    t = open_tables(spark, tables_dir)
    # Orders and products are complete before the stream starts: reduce them
    # to current rows once, keeping only the columns the joins need, instead
    # of in every micro-batch.
    orders = replace_table(t.current("sales_orders").select("id", "order_date"),
                           os.path.join(folder, "orders"))
    products = replace_table(t.current("products").select("id", "cost_price"),
                             os.path.join(folder, "products"))
    items = stream_table(spark, items_location, "sales_order_items", files_per_batch)
    output = os.path.join(folder, "monthly_gross_profit")
    start_monthly_gross_profit(items, orders, products,
                               os.path.join(folder, "checkpoint"), output).awaitTermination()
    return read_published(spark, output).select("month", "revenue", "cogs", "gross_profit") \
        .orderBy("month")


def stream_monthly_gross_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = os.path.join(default_workspace(spark, tables_dir), "streams", "monthly_gross_profit")
    return stream_monthly_gross_profit(spark, tables_dir, tables_dir, folder)
