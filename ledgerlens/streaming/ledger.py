"""Stock movements posted continuously from streams of order lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.load_rules import purchase_movements, sale_movements
from ledgerlens.session import default_workspace
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import open_tables
from ledgerlens.streaming.sources import stream_table


def start_inventory_ledger(sales_lines: DataFrame, purchase_lines: DataFrame,
                           sales_orders: DataFrame, purchase_orders: DataFrame,
                           checkpoint: str, ledger: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start posting: each line stream is de-duplicated by id and joined with
    its static order table; both feeds append to one Parquet ledger.

    The file sink commits each micro-batch through its own log, so a batch
    replayed after a restart is not appended twice, and the de-duplication
    state makes a line repeated in the input post once.
    """
    movements = purchase_movements(purchase_orders, purchase_lines.dropDuplicates(["id"])) \
        .unionByName(sale_movements(sales_orders, sales_lines.dropDuplicates(["id"])))
    writer = (
        movements.writeStream.outputMode("append")
        .format("parquet")
        .option("path", ledger)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_inventory_ledger(spark: SparkSession, sales_location: str, purchase_location: str,
                            tables_dir: str, folder: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Post what has arrived and return the ledger appended so far."""
    t = open_tables(spark, tables_dir)
    ledger = os.path.join(folder, "ledger")
    # Order headers are complete before the streams start: reduce them to
    # current rows once instead of in every micro-batch.
    sales_orders = replace_table(t.current("sales_orders").select("id", "order_date"),
                                 os.path.join(folder, "sales_orders"))
    purchase_orders = replace_table(t.current("purchase_orders").select("id", "order_date"),
                                    os.path.join(folder, "purchase_orders"))
    start_inventory_ledger(
        stream_table(spark, sales_location, "sales_order_items", files_per_batch),
        stream_table(spark, purchase_location, "purchase_order_items", files_per_batch),
        sales_orders, purchase_orders,
        os.path.join(folder, "checkpoint"), ledger,
    ).awaitTermination()
    return spark.read.parquet(ledger)


def stream_inventory_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = os.path.join(default_workspace(spark, tables_dir), "streams", "inventory_ledger")
    return stream_inventory_ledger(spark, tables_dir, tables_dir, tables_dir, folder)
