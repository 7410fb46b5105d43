"""Dictionary encoding of text columns for model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import with_sequence

NULL_CODE = -1


def category_codes(df: DataFrame, column: str, checkpoint_fallback: str | None = None) -> DataFrame:
    """Dictionary of ``column``: each distinct value with its 0-based position
    among the sorted distinct non-NULL values; NULL, if present, gets -1.

    Values compare exactly and sort by code point (Spark compares strings
    by their UTF-8 bytes, which orders code points the same way).  Distinct
    values are found with a partial aggregate, and positions are assigned
    by the distributed numbering in ``with_sequence``, so a column with many
    distinct values never meets in one task.
    """
    values = df.select(F.col(column).alias("value")).distinct()
    coded = with_sequence(values.filter(F.col("value").isNotNull()), ["value"], column="code",
                          start=0, checkpoint_fallback=checkpoint_fallback)
    nulls = values.filter(F.col("value").isNull()).select("value", F.lit(NULL_CODE).alias("code"))
    return coded.select("value", F.col("code").cast("int").alias("code")).unionByName(
        nulls.select("value", F.col("code").cast("int").alias("code"))
    )


def apply_codes(df: DataFrame, column: str, dictionary: DataFrame, output: str) -> DataFrame:
    """Add ``output``: the code of ``column``'s value in ``dictionary``.

    NULL and values missing from the dictionary get -1.  The dictionary is
    joined without a hint; it is broadcast when measured small.
    """
    codes = dictionary.filter(F.col("value").isNotNull()).select(
        F.col("value").alias(column), F.col("code").alias(output)
    )
    return df.join(codes, column, "left").withColumn(
        output, F.coalesce(F.col(output), F.lit(NULL_CODE)).cast("int")
    )
