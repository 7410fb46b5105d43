"""Writing tables: idempotent batch appends, replacements and published views."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COLUMN = "batch"
COMPLETE = "_COMPLETE"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within its file system."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def save_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, which then is the latest version in ``folder``.

    For outputs of several parts that belong together, such as a model and its
    dictionaries.  Readers see the version before until every part is written,
    so a run that stops half-way changes nothing.
    """
    version = os.path.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    write(version)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(version, COMPLETE))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()
    return version


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version in ``folder``, if there is one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", COMPLETE))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    names = [status.getPath().getParent().getName() for status in found or []]
    return os.path.join(folder, max(names)) if names else None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and
    return the written table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, path: str, batch: str | int) -> DataFrame:
    """Append ``df`` to the table at ``path`` as batch ``batch``.

    Each batch has a partition folder of its own that a replay replaces as a
    whole, so rows that the replay lacks go, also when it is empty.
    Returns the rows of that batch as stored.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={quote(str(batch), safe='')}")
    schema = StructType([*df.schema.fields, StructField(BATCH_COLUMN, StringType())])
    stored = read_batches(df.sparkSession, path, schema)
    return stored.filter(F.col(BATCH_COLUMN) == str(batch)).drop(BATCH_COLUMN)


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All batches appended at ``path``, with the batch label as text.

    Given the table's schema (batch column included), labels such as ``007``
    are read exactly as written instead of being inferred as numbers.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        return reader.schema(schema).parquet(path)
    return reader.parquet(path).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string"))


def publish_views(spark: SparkSession, relations: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Publish each relation as a catalog table of its name for all SQL clients.

    A version is written completely, in a new folder under ``folder/<name>``,
    before the name moves to it.  Returns the row count of each relation."""
    counts = {}
    for name, df in relations.items():
        version = os.path.join(folder, name, uuid.uuid4().hex)
        counts[name] = replace_table(df, version).count()
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=version, source="parquet")
    return counts
