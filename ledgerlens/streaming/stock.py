"""Stock levels kept current from a stream of ledger movements."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.reports import stock_levels_from_totals
from ledgerlens.session import default_workspace
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import open_tables
from ledgerlens.streaming.publish import publish_version, read_published
from ledgerlens.streaming.sources import stream_table


def start_stock_levels(movements: DataFrame, products: DataFrame, checkpoint: str,
                       output: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream: movements de-duplicated by id, summed per product.

    The per-product sums are streaming state (one row per product, so the
    state is bounded by the product table).  Each micro-batch publishes the
    full stock levels, joined with the product table, as a new version of
    ``output`` (see ``publish``); replaying a batch rewrites its own version.
    No lateness cut-off applies: every movement counts however old its date.
    """
    totals = (
        movements.dropDuplicates(["id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("stock"))
    )

    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(stock_levels_from_totals(batch, products), output, batch_id, written)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stock_levels(spark: SparkSession, output: str) -> DataFrame:
    return read_published(spark, output).orderBy("current_stock", "code", "name", "category",
                                              "min_stock")


def stream_stock_levels(spark: SparkSession, movements_location: str, tables_dir: str,
                        folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over what has arrived and return the published levels."""
    # The product table is complete before the stream starts: reduce it to
    # current rows once, not in every micro-batch.
    products = replace_table(open_tables(spark, tables_dir).current("products"),
                             os.path.join(folder, "products"))
    movements = stream_table(spark, movements_location, "inventory_movements", files_per_batch)
    output = os.path.join(folder, "stock_levels")
    start_stock_levels(movements, products, os.path.join(folder, "checkpoint"),
                       output).awaitTermination()
    return read_stock_levels(spark, output)


def stream_stock_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = os.path.join(default_workspace(spark, tables_dir), "streams", "stock_levels")
    return stream_stock_levels(spark, tables_dir, tables_dir, folder)
