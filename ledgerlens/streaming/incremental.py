"""Incremental maintenance of the revenue mart from appended sales batches.

A batch of new orders and their lines contributes a *delta*: its
mart_revenue groups.  Deltas are stored partitioned by (month, batch) and
written with dynamic partition overwrite, so rewriting a batch replaces its
own delta and nothing else.  The mart is stored partitioned by month; after a
batch lands, only the months it touches are recomputed, from the deltas of
those months (partition pruning reads nothing else), and replaced in place.

Because a month is always rebuilt from the deltas rather than patched, a run
that stops between the two writes is repaired by rerunning it, and rerunning
an already merged batch changes nothing.

A batch may come again with corrections.  Where it no longer has sales in a
month, a row marked ``is_empty`` takes the place of its old ones, so the month
is rebuilt like any other; readers skip such rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money_sum
from ledgerlens.plans import models
from ledgerlens.session import stored
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.sinks import path_exists

GROUP_KEYS = ("month", "industry", "category", "product_name")
MART_COLUMNS = (*GROUP_KEYS, "total_quantity", "total_revenue", "total_cost", "gross_profit")


def batch_delta(orders: DataFrame, items: DataFrame, customers: DataFrame,
                products: DataFrame) -> DataFrame:
    """The mart groups of one batch of orders and their lines."""
    return models.mart_revenue(
        models.stg_sales(orders, items), models.stg_products(products),
        models.stg_customers(customers),
    )


def merge_batch(spark: SparkSession, folder: str, batch: str, orders: DataFrame,
                items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Merge one batch into the mart stored under ``folder``; returns the mart.

    ``customers`` and ``products`` are the current dimension tables;
    ``orders`` and ``items`` are the batch's new orders and lines.
    """
    deltas_path = os.path.join(folder, "deltas")
    mart_path = os.path.join(folder, "mart")
    delta = batch_delta(orders, items, customers, products).withColumn("is_empty", F.lit(False))
    if path_exists(spark, deltas_path):
        before = _read_deltas(spark, deltas_path).filter(F.col("batch") == batch).select("month").distinct()
        delta = stored(delta, "mart-delta")
        delta = delta.unionByName(_empty(before.join(delta, "month", "left_anti")), allowMissingColumns=True)
        # The months are read from the folder that is written next.
        delta = stored(delta, "mart-delta")
    delta = delta.withColumn("batch", F.lit(batch))
    (
        delta.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch")
        .parquet(deltas_path)
    )
    deltas = _read_deltas(spark, deltas_path)
    touched = deltas.filter(F.col("batch") == batch).select("month").distinct()
    rebuilt = (
        deltas.filter(_has_sales()).join(touched, "month", "left_semi")
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("total_quantity").cast("bigint").alias("total_quantity"),
            money_sum("total_revenue").alias("total_revenue"),
            money_sum("total_cost").alias("total_cost"),
        )
        .withColumn("gross_profit", (F.col("total_revenue") - F.col("total_cost")).cast(MONEY_SUM))
        .select(*MART_COLUMNS, F.lit(False).alias("is_empty"))
    )
    left = deltas.filter(_has_sales()).select("month").distinct()
    rebuilt = rebuilt.unionByName(_empty(touched.join(left, "month", "left_anti")), allowMissingColumns=True)
    (
        rebuilt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(mart_path)
    )
    return read_mart(spark, folder)


def _empty(months: DataFrame) -> DataFrame:
    return months.select("month", F.lit(True).alias("is_empty"))


def _has_sales() -> Column:
    return ~F.coalesce("is_empty", F.lit(False))


_MART_SCHEMA = (
    "industry string, category string, product_name string, total_quantity bigint, "
    "total_revenue decimal(38,2), total_cost decimal(38,2), gross_profit decimal(38,2), "
    "is_empty boolean, month date"
)
_DELTA_SCHEMA = (
    "industry string, category string, product_name string, total_quantity bigint, "
    "total_revenue decimal(38,2), total_cost decimal(38,2), gross_profit decimal(38,2), "
    "is_empty boolean, month date, batch string"
)


def _read_deltas(spark: SparkSession, path: str) -> DataFrame:
    # An explicit schema keeps batch labels as text whatever they look like.
    return spark.read.schema(_DELTA_SCHEMA).parquet(path)


def merged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the batches merged so far."""
    return _read_deltas(spark, os.path.join(folder, "deltas")).select("batch").distinct()


def read_mart(spark: SparkSession, folder: str) -> DataFrame:
    mart_path = os.path.join(folder, "mart")
    if not path_exists(spark, mart_path):
        return spark.createDataFrame([], _MART_SCHEMA).select(*MART_COLUMNS)
    return spark.read.schema(_MART_SCHEMA).parquet(mart_path).filter(_has_sales()).select(*MART_COLUMNS)
