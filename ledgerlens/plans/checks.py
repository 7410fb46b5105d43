"""Data quality jobs over the stored tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.plans import models
from ledgerlens.sources.schemas import TABLES
from ledgerlens.sources.tables import open_tables


def _stored(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    t = open_tables(spark, tables_dir)
    return {n: t.raw(n) for n in (names or TABLES)}


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_stored(spark, tables_dir))


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_stored(spark, tables_dir))


def check_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_stored(spark, tables_dir))


def check_type_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_type_bounds(_stored(spark, tables_dir))


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared tests on source tables as stored and on the staging models."""
    t = open_tables(spark, tables_dir)
    sources = {n: t.raw(n) for n in {table for table, _, _ in quality.SOURCE_TESTS}}
    staged = {
        "stg_customers": models.stg_customers(t.current("customers")),
        "stg_products": models.stg_products(t.current("products")),
        "stg_sales": models.stg_sales(t.current("sales_orders"), t.current("sales_order_items")),
    }
    return quality.quality_report(sources, staged)
