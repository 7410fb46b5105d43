"""Repeatable train/test splits.

``randomSplit`` depends on the data's partitioning and row order, so it
changes when a table is rewritten.  Here each row's place is decided by a
seeded hash of its key: rows are ranked by ``md5("<seed>:<key>")`` with the
distributed numbering of ``with_sequence``, and the first ``ceil(test_size ×
n)`` rows of each stratum are test rows.  The split is exact in size, looks
random, and depends only on the seed and the keys.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import with_sequence


def split_hash(seed: int, key: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def seeded_split(df: DataFrame, key: Column, test_size: float = 0.2, seed: int = 42,
                 stratum: str | None = None, checkpoint_fallback: str | None = None) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_size × n) test rows per stratum.

    ``key`` identifies a row (a string column); ``stratum`` names a column
    whose values are split separately (stratified), or None for one split.
    """
    strata = [F.col(stratum)] if stratum else []
    hashed = df.withColumn("_split_hash", split_hash(seed, key)).withColumn("_split_key", key)
    ranked = with_sequence(hashed, [*strata, "_split_hash", "_split_key"], column="_split_pos",
                           start=0, checkpoint_fallback=checkpoint_fallback)
    fraction = F.lit(Decimal(str(test_size)))
    if stratum:
        # One row per stratum: first position and size.
        bounds = ranked.groupBy(stratum).agg(
            F.min("_split_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
        )
        ranked = ranked.join(F.broadcast(bounds), stratum, "inner")
        position = F.col("_split_pos") - F.col("_first")
    else:
        n = ranked.agg(F.count(F.lit(1)).alias("_n")).scalar()
        ranked = ranked.withColumn("_n", n)
        position = F.col("_split_pos")
    n_test = F.ceil(F.col("_n").cast("decimal(20,0)") * fraction)
    return ranked.withColumn("is_test", position < n_test).drop(
        "_split_hash", "_split_key", "_split_pos", "_first", "_n"
    )
