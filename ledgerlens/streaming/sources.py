"""Streaming reads of table files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import spec


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, location: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """An unbounded stream of a table's rows, in file order.

    ``location`` is either the table's own folder, where new part files
    land, or a folder holding ``<name>.parquet`` files.  ``files_per_batch``
    caps the files one micro-batch takes, which bounds batch size when a
    backlog has built up.
    """
    reader = spark.readStream.schema(spec(name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    own = os.path.join(location, f"{name}.parquet")
    if _is_dir(spark, own):
        return reader.parquet(own)
    if os.path.basename(os.path.normpath(location)) in (name, f"{name}.parquet"):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
