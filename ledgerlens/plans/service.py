"""Equipment service: loading visits, their history and what warranties cost."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import days_between, line_value, money_sum
from ledgerlens.session import default_workspace
from ledgerlens.sources.loader import append_table, read_stored
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import Tables, open_tables


def _amount_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast(MONEY_SUM)).alias(name)


def service_history(visits: DataFrame, parts: DataFrame, items: DataFrame,
                    orders: DataFrame) -> DataFrame:
    """One row per visit with the equipment line, its customer and the parts used."""
    used = parts.groupBy(F.col("service_record_id").alias("visit_id")).agg(
        F.sum("quantity").alias("parts_quantity"), money_sum(line_value()).alias("parts_amount"))
    lines = items.select(F.col("id").alias("sold_item_id"), "product_id", "order_id")
    sold = orders.select(F.col("id").alias("order_id"), "customer_id", "order_date")
    return (
        visits.withColumnRenamed("id", "visit_id")
        .join(lines, "sold_item_id", "left").join(sold, "order_id", "left").join(used, "visit_id", "left")
        .select("visit_id", "service_date", "service_type", "technician_id", "sold_item_id",
                "product_id", "order_id", "customer_id",
                days_between("service_date", "order_date").alias("days_since_sale"),
                F.coalesce("parts_quantity", F.lit(0).cast("bigint")).alias("parts_quantity"),
                _amount_or_zero("parts_amount"))
    )


def build_service_history(spark: SparkSession, t: Tables, store: str) -> DataFrame:
    """Load visits and parts into ``store`` and return the history of all stored visits.

    Visits of unknown equipment or technicians, and parts of unknown visits or
    products, go to the quarantine with their reasons.  Rows already stored
    are skipped, so loading the same rows again changes nothing.
    """
    parents = {name: t.current(name) for name in ("sales_order_items", "employees", "products")}
    for name in ("service_records", "service_parts"):
        append_table(spark, t.current(name), store, name, parents=parents)
    return service_history(read_stored(spark, store, "service_records"),
                           read_stored(spark, store, "service_parts"),
                           parents["sales_order_items"], t.current("sales_orders"))


def warranty_cost_by_product(products: DataFrame, items: DataFrame, visits: DataFrame,
                             parts: DataFrame) -> DataFrame:
    """Per sold product, gross profit against the parts its warranty visits used.

    Parts are summed per visit, visits per sold line and lines per product
    before each join, so nothing is counted twice.
    """
    used = parts.groupBy(F.col("service_record_id").alias("id")).agg(money_sum(line_value()).alias("parts"))
    warranty = F.lower(F.regexp_replace("service_type", r"^\s+|\s+$", "")) == "warranty"
    per_line = (
        visits.filter("sold_item_id is not null").join(used, "id", "left")
        .groupBy(F.col("sold_item_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count(F.when(warranty, 1)).alias("warranty_visits"),
             money_sum(F.when(warranty, F.col("parts"))).alias("warranty_parts"))
    )
    per_product = (
        items.join(per_line, "id", "left").groupBy("product_id")
        .agg(money_sum(line_value()).alias("revenue"), F.sum("quantity").alias("units"),
             *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("visits", "warranty_visits")],
             money_sum("warranty_parts").alias("warranty_parts"))
        .withColumn("warranty_parts", _amount_or_zero("warranty_parts"))
    )
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "cost_price")
    return (
        per_product.join(catalog, "product_id")
        .withColumn("gross_profit", (F.col("revenue") - F.col("units") * F.col("cost_price")).cast(MONEY_SUM))
        .select("product_id", "product_name", "gross_profit", "visits", "warranty_visits", "warranty_parts",
                (F.col("gross_profit") - F.col("warranty_parts")).cast(MONEY_SUM).alias("profit_after_warranty"))
    )


# Jobs reading the stored tables under a folder.

def build_service_history_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load into ``store``, or into a new store folder in the workspace."""
    target = store or os.path.join(default_workspace(spark, tables_dir), "service", uuid.uuid4().hex)
    return build_service_history(spark, open_tables(spark, tables_dir), target)


def warranty_cost_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return warranty_cost_by_product(t.current("products"), t.current("sales_order_items"),
                                    t.current("service_records"), t.current("service_parts"))
