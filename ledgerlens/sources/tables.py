"""Reading stored tables and reducing them to their current rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import spec


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as Parquet under ``tables_dir``.

    A table is either a single ``<name>.parquet`` file or a folder of that
    name holding part files; both read the same way.
    """
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    The schema is given explicitly, so no file footers are sampled to infer it
    and every reader sees the same types.  Column pruning and filter pushdown
    still reach the Parquet scan.
    """
    return spark.read.schema(spec(name).schema).parquet(table_path(tables_dir, name))


def current_rows(df: DataFrame, has_versions: bool | None = None) -> DataFrame:
    """One current row per ``id``.

    Tables that carry ``created_at`` may hold several versions of an id (an
    order re-sent with a new status); the version with the greatest
    ``created_at`` is current, and rows equal in ``id`` and ``created_at`` are
    identical copies.  Other tables repeat only whole rows, so any row of an
    id will do.  Kept rows are not altered.

    Plan shape: ``row_number() = 1`` over ``id``, which Spark plans with a
    partial group limit before the shuffle, so repeats are dropped map-side
    and only the columns a query uses are read (a keyed de-duplication with
    ``first()`` would fall back to sort-based aggregation, and ``distinct()``
    would read every column).  Ids are near-unique, so the shuffle on ``id``
    has no hot key.
    """
    if has_versions is None:
        has_versions = "created_at" in df.columns
    latest_first = Window.partitionBy("id").orderBy(
        F.col("created_at").desc() if has_versions else F.col("id")
    )
    return (
        df.withColumn("_version_rank", F.row_number().over(latest_first))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


class Tables:
    """The stored tables under one folder, read lazily.

    ``raw(name)`` is the table as stored; ``current(name)`` is it reduced to
    current rows.  Nothing is read until a query runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.tables_dir, name)

    def current(self, name: str) -> DataFrame:
        return current_rows(self.raw(name), spec(name).has_versions)


STORE_MARKER = "_ledgerlens_store"


def mark_store(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as a validated store: every table in it has unique
    ids, so its rows are already current."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, STORE_MARKER))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        fs.create(path, True).close()


def is_store(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, STORE_MARKER))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


class StoredTables(Tables):
    """Tables of a validated store, whose ids are unique by construction:
    current rows are the stored rows, read without a de-duplicating shuffle."""

    def current(self, name: str) -> DataFrame:
        return self.raw(name)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables under ``folder``: a validated store is read as is, raw
    extracts are reduced to current rows."""
    return StoredTables(spark, folder) if is_store(spark, folder) else Tables(spark, folder)


class Snapshot(Tables):
    """Current rows of some tables, written once and read back from there.

    A batch of reports over a snapshot sees one consistent state of the
    tables, even if new extracts land while it runs, and reduces each table
    to current rows once instead of once per report.  The snapshot is a set
    of Parquet tables under ``folder``, so an executor lost later only costs
    a re-read, not a recomputation.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str, names: list[str]):
        super().__init__(spark, folder)
        source = open_tables(spark, tables_dir)
        # A table's files are listed when it is opened: open all before the first is written.
        opened = {name: source.current(name) for name in names}
        for name, rows in opened.items():
            rows.write.mode("overwrite").parquet(table_path(folder, name))
        self.names = tuple(names)

    def current(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(f"{name!r} is not part of this snapshot")
        return self.raw(name)
