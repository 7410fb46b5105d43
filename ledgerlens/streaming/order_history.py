"""Every version of re-sent sales orders, with the time in which it was valid.

Batches arrive in any order and may repeat.  ``versions`` keeps each version
once; ``history`` adds the moment at which the next one took over.  Both are
partitioned by ranges of order ids, and a batch rebuilds the ranges it touches
and no others.  A run that stops half-way is repaired by loading its batch
again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import default_workspace
from ledgerlens.sources.schemas import spec
from ledgerlens.sources.sinks import path_exists
from ledgerlens.sources.tables import scan_table

# One task rebuilds one range, so this bounds its work.
ORDERS_PER_RANGE = 1_000_000
_ORDER = spec("sales_orders")
_DETAILS = [c for c in _ORDER.columns if c not in ("id", "created_at")]
HISTORY_COLUMNS = ["order_id", *_DETAILS, "valid_from", "valid_to"]


def add_order_versions(batch: DataFrame, folder: str, orders_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """Add the orders in ``batch`` to the history in ``folder``; returns the history.

    A version is an order id and its created_at; rows without either are left
    out.  Always use the same ``orders_per_range`` for one folder.
    """
    spark = batch.sparkSession
    versions_path, history_path = os.path.join(folder, "versions"), os.path.join(folder, "history")
    batch = (batch.filter("id is not null and created_at is not null").select(*_ORDER.columns)
             .withColumn("id_range", F.floor(F.col("id") / orders_per_range)))
    # One number for each range of orders: small, and it lets the scans skip all others.
    ranges = [r.id_range for r in batch.select("id_range").distinct().collect()]
    if path_exists(spark, versions_path):
        known = _versions(spark, versions_path, ranges).select("id_range", "id", "created_at")
        batch = batch.join(known, ["id_range", "id", "created_at"], "left_anti")
    batch.write.mode("append").partitionBy("id_range").parquet(versions_path)

    by_order = Window.partitionBy("id_range", "id").orderBy("created_at")
    history = (
        _versions(spark, versions_path, ranges).repartition("id_range")
        .withColumn("_before", F.lag("created_at").over(by_order))
        .filter("_before is null or _before < created_at")  # exact repeats count once
        .withColumn("valid_to", F.lead("created_at").over(by_order))
        .select(F.col("id").alias("order_id"), *_DETAILS, F.col("created_at").alias("valid_from"), "valid_to", "id_range")
    )
    history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "id_range").parquet(history_path)
    return read_order_history(spark, folder)


def _versions(spark: SparkSession, path: str, ranges: list[int]) -> DataFrame:
    schema = _ORDER.schema.simpleString()[len("struct<"):-1] + ",id_range:bigint"
    return spark.read.schema(schema.replace(":", " ")).parquet(path).filter(F.col("id_range").isin(ranges))


def read_order_history(spark: SparkSession, folder: str) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in _ORDER.schema.fields}
    types |= {"order_id": types["id"], "valid_from": types["created_at"], "valid_to": types["created_at"]}
    schema = ", ".join(f"{c} {types[c]}" for c in HISTORY_COLUMNS)
    return spark.read.schema(f"{schema}, id_range bigint").parquet(
        os.path.join(folder, "history")).select(*HISTORY_COLUMNS)


def orders_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The sales orders as they were known at ``moment``, for reports of that time."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.withColumnsRenamed({"order_id": "id", "valid_from": "created_at"}).select(*_ORDER.columns)


def sales_order_history_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Add the extract under ``tables_dir`` to the history in ``folder``.

    Without ``folder`` a new history is begun in the workspace.
    """
    target = folder or os.path.join(default_workspace(spark, tables_dir), "order_history", uuid.uuid4().hex)
    return add_order_versions(scan_table(spark, tables_dir, "sales_orders"), target)
