"""Consecutive numbering of rows in a stated order, without a single partition.

The rows are range-partitioned and sorted by the order (Spark samples the
keys so partitions are balanced; a tie-breaking unique key makes every sort
key distinct, so no range is hot).  Each row takes its position inside its
partition, the partition sizes are counted into a table with one row per
partition, and a running total over that small table gives each partition's
first number.  The sorted frame is checkpointed first, so the counting pass
and the numbering pass see the same partitions even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_sequence(df: DataFrame, order: list[str | Column], column: str = "seq",
                  start: int | Column = 1, checkpoint_fallback: str | None = None) -> DataFrame:
    """Add ``column`` = start + the row's 0-based position in ``order``.

    ``order`` must make rows distinct (end it with a unique key) for the
    numbering to be repeatable.  ``start`` may be a column of a one-row
    frame's value, such as one more than the largest stored id.
    """
    spark = df.sparkSession
    ranked = df.sort(*order).withColumn("_row_pos", F.monotonically_increasing_id())
    checkpoint_dir(spark, checkpoint_fallback)
    ranked = ranked.checkpoint(eager=True)
    ranked = (
        ranked.withColumn("_part", F.shiftright(F.col("_row_pos"), _POSITION_BITS))
        .withColumn("_local", F.col("_row_pos") - F.shiftleft(F.col("_part"), _POSITION_BITS))
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranked.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(column, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_row_pos", "_part", "_local", "_offset")
    )
