"""Invoices not paid in time, reported while invoices and payments arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import money_sum
from ledgerlens.plans.reports import books_close_date
from ledgerlens.session import default_workspace
from ledgerlens.sources.schemas import MONEY, MONEY_SUM
from ledgerlens.sources.tables import open_tables
from ledgerlens.streaming.publish import publish_version, read_published
from ledgerlens.streaming.sources import stream_table


def unpaid_invoices(entries: DataFrame, as_of: Column) -> DataFrame:
    """Invoices due before ``as_of`` whose payments by the due date fall short.

    ``entries`` holds one row per invoice (without ``day``) and one per invoice
    and payment day.
    """
    billed = entries.filter(F.isnull("day") & (F.col("due_date") < as_of)).select(
        "invoice_id", "due_date", F.col("total_amount").cast(MONEY))
    in_time = (
        entries.filter("day is not null").select("invoice_id", "day", "amount").join(billed, "invoice_id")
        .filter("day <= due_date").groupBy("invoice_id").agg(money_sum("amount").alias("paid_in_time"))
    )
    missing = (F.col("total_amount") - F.col("paid_in_time")).cast(MONEY_SUM)
    return (
        billed.join(in_time, "invoice_id", "left")
        .withColumn("paid_in_time", F.coalesce("paid_in_time", F.lit(0).cast(MONEY_SUM)))
        .withColumn("missing", missing).filter("missing > 0")
        .select("invoice_id", "due_date", "total_amount", "paid_in_time", "missing")
    )


def start_unpaid_invoices(invoices: DataFrame, payments: DataFrame, as_of: dt.date, checkpoint: str,
                          output: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; every batch publishes the list as it stands then.

    A payment can come before its invoice, or so late that it withdraws a report,
    so nothing may be forgotten: the state is one row per invoice and one per
    invoice and payment day, beside the ids that tell repeated rows.
    """
    billed = invoices.select(
        F.lit("invoice").alias("kind"), "id", F.col("id").alias("invoice_id"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast(MONEY).alias("amount"), "due_date", "total_amount")
    paid = payments.filter("invoice_id is not null").select(
        F.lit("payment").alias("kind"), "id", "invoice_id", F.col("payment_date").alias("day"), "amount",
        F.lit(None).cast("date").alias("due_date"), F.lit(None).cast(MONEY).alias("total_amount"))
    entries = (
        billed.unionByName(paid).dropDuplicates(["kind", "id"]).groupBy("invoice_id", "day")
        .agg(money_sum("amount").alias("amount"), F.max("due_date").alias("due_date"), F.max("total_amount").alias("total_amount"))
    )
    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(unpaid_invoices(batch, F.lit(as_of)), output, batch_id, written)

    writer = entries.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_unpaid_invoices(spark: SparkSession, invoices_location: str, payments_location: str, folder: str,
                           as_of: dt.date, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over what has arrived and return the published list."""
    output = os.path.join(folder, "unpaid_invoices")
    start_unpaid_invoices(stream_table(spark, invoices_location, "invoices", files_per_batch),
                          stream_table(spark, payments_location, "payments", files_per_batch),
                          as_of, os.path.join(folder, "checkpoint"), output).awaitTermination()
    return read_published(spark, output)


def stream_unpaid_invoices_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The list as of a day, by default the close of the books."""
    if as_of is None:
        orders = open_tables(spark, tables_dir).current("sales_orders")
        as_of = spark.range(1).select(books_close_date(orders)).first()[0]
    folder = os.path.join(default_workspace(spark, tables_dir), "streams", f"unpaid_invoices-{as_of}")
    return stream_unpaid_invoices(spark, tables_dir, tables_dir, folder, as_of)
