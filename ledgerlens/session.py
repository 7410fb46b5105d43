"""Spark session settings the jobs are designed for, and shared storage paths."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# measured sizes (a dimension is broadcast only when it is measured small),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of frames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps every seen id; RocksDB holds that state
    # off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

WORKSPACE_CONF = "spark.ledgerlens.workspace"
# Removes a statement's shuffle files as soon as it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows go to Python functions in batches, which executors hold several times
# over.  By default a batch is bounded by its rows, however long their texts.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``conf`` overrides or extends them (for example shuffle partitions sized to
    the cluster).  On a cluster leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession, fallback: str | None = None) -> str:
    """The folder that every executor and the Spark driver can read and write.

    The cluster names it in ``spark.checkpoint.dir``; a checkpoint folder set
    on the context counts as well.  Only a session that runs in one process
    may do without: it gets a temporary folder.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not named:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        named = fallback or tempfile.mkdtemp(prefix="ledgerlens-shared-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    return named


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts lineage: what follows neither recomputes the frame nor depends
    on executors that held it.  So the shuffle files of the write are removed
    at once, and a long chain of steps needs the disk of one.  Python functions
    in it get batches of ``BATCH_BYTES``, unless the session sets another size.
    """
    conf = df.sparkSession.conf
    folder = f"{shared_folder(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = conf.get(SHUFFLE_CLEANUP_CONF, "false")
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    batch_bytes = conf.get(BATCH_BYTES_CONF, None)
    conf.set(BATCH_BYTES_CONF, batch_bytes or BATCH_BYTES)
    try:
        df.write.parquet(folder, compression=compression)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, before)
        if batch_bytes is None:
            conf.unset(BATCH_BYTES_CONF)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def release_unused(spark: SparkSession) -> None:
    """Free what frames that are no longer referenced still hold.

    Spark drops their broadcast tables and shuffle records only once the Spark
    driver's JVM has collected them as garbage, which it may put off until its
    heap is full.  Chains of many small statements call this now and then.
    """
    spark.sparkContext._jvm.System.gc()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The checkpoint folder, set up if need be.

    ``fallback`` serves only a session that runs in one process and has no
    shared folder; anywhere else a missing folder is an error.
    """
    return shared_folder(spark, fallback)


def default_workspace(spark: SparkSession, tables_dir: str) -> str:
    """Where jobs keep their outputs when no folder is given.

    ``spark.ledgerlens.workspace`` if set, else a ``ledgerlens`` folder in the
    session's warehouse.  The sub-folder carries a digest of the dataset's full
    path, so datasets whose folders share a name stay apart.
    """
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = os.path.join(_local_path(warehouse), "ledgerlens")
    label = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(os.path.normpath(tables_dir)))
    full = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(_local_path(tables_dir))
    return os.path.join(base, f"{label or 'root'}-{hashlib.sha256(full.encode()).hexdigest()[:12]}")


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri
