"""Publishing complete snapshots from a stream so readers never see a
half-written table.

Each micro-batch writes its snapshot to its own version folder
``<output>/snapshot-<batch id>`` (replaying a batch rewrites the same folder), and
only after that write has committed does it drop a marker
``<output>/_published/<batch id>``.  Readers take the newest marked version,
so they always read a complete snapshot.  Versions older than the last two
that the same run wrote are removed by that run.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

KEEP_VERSIONS = 2
_MARKERS = "_published"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _version_name(batch_id: int) -> str:
    return f"{batch_id:020d}"


def publish_version(snapshot: DataFrame, output: str, batch_id: int,
                    written_by_this_run: list[int]) -> None:
    """Write ``snapshot`` as version ``batch_id`` of ``output`` and mark it
    published; prune this run's older versions."""
    spark = snapshot.sparkSession
    name = _version_name(batch_id)
    snapshot.write.mode("overwrite").parquet(posixpath.join(output, f"snapshot-{name}"))
    fs, marker = _fs_path(spark, posixpath.join(output, _MARKERS, name))
    fs.create(marker, True).close()
    if batch_id not in written_by_this_run:
        written_by_this_run.append(batch_id)
    for old in written_by_this_run[:-KEEP_VERSIONS]:
        old_name = _version_name(old)
        fs.delete(_fs_path(spark, posixpath.join(output, _MARKERS, old_name))[1], False)
        fs.delete(_fs_path(spark, posixpath.join(output, f"snapshot-{old_name}"))[1], True)
    del written_by_this_run[:-KEEP_VERSIONS]


def latest_version(spark: SparkSession, output: str) -> str | None:
    fs, markers = _fs_path(spark, posixpath.join(output, _MARKERS))
    if not fs.exists(markers):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(markers)]
    return max(names) if names else None


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The newest completely written snapshot at ``output``."""
    name = latest_version(spark, output)
    if name is None:
        raise FileNotFoundError(f"nothing published at {output}")
    return spark.read.parquet(posixpath.join(output, f"snapshot-{name}"))
