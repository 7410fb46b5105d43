"""Stored frames leave nothing but their own files."""

from __future__ import annotations

import gc
import time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F
from ledgerlens.session import BATCH_BYTES_CONF, release_unused, stored


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f.name for folder in disk.localDirs() for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_stored_frames_leave_no_shuffle_files(spark):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffle_files(spark)
    kept = stored(rows, "counts")
    assert not shuffle_files(spark) - before
    assert kept.count() == 7


def test_stored_steps_pass_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('abcdefgh', 1000) as text")
    rows = stored(texts.mapInArrow(sizes, "n bigint, size bigint"), "batch-sizes").collect()
    assert sum(r.n for r in rows) == 3000
    assert max(r["size"] for r in rows) < 5 << 20
    assert spark.conf.get(BATCH_BYTES_CONF, None) is None


def test_release_unused_removes_files_of_dropped_frames(spark):
    before = shuffle_files(spark)
    assert len(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().collect()) == 7
    left = shuffle_files(spark) - before
    assert left
    for _ in range(40):  # Spark removes them in the background
        gc.collect()
        release_unused(spark)
        if not left & shuffle_files(spark):
            break
        time.sleep(0.5)
    assert not left & shuffle_files(spark)
