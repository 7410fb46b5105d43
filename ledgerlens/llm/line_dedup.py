"""Drop lines that many documents share, keeping each in one document.

A line's key ignores case (A-Z) and white space at its ends.  Keys of at least
``MIN_CHARS`` characters found in at least ``MIN_DOCUMENTS`` documents are
shared; a shared line stays only in the largest doc_id that holds it.

Only 128-bit hashes of the long lines travel.  They are range-partitioned by
hash, document and position and stored in that order, so a line that a third
of all documents hold spreads over many partitions.  Reading the sorted table,
each task meets equal hashes in a row and passes on one summary per hash.  The
result is one compressed keep bitmap per document (its kept runs of lines),
which is applied where the text is.

Everything is built-in column functions.  Defined results: a null or empty
text is one empty line; equal lines within one document share their fate; an
empty table gives an empty result.  A document's id must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _UPPER.lower()))


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                  min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Document and position of every line to drop."""
    keys = (
        docs.select("doc_id", F.posexplode(text_lines()).alias("pos", "line"))
        .filter(F.length("line") >= min_chars)
        .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
        .filter(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                "doc_id", "pos")
    )
    order = ["h1", "h2", F.col("doc_id").desc(), "pos"]
    ordered = stored(keys.repartitionByRange(*order).sortWithinPartitions(*order), "line-hashes")
    # A document's first occurrence of a key stands for its others.
    shared = (
        ordered.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("one").alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= min_documents)
    )
    return (ordered.join(shared, ["h1", "h2"]).filter("doc_id < keeper").select("doc_id", "pos"))


def keep_bitmaps(docs: DataFrame, **limits: int) -> DataFrame:
    """One row for each document that loses lines: the dropped positions and
    how many they are.  The bitmap is complete with ``kept_runs``."""
    return dropped_lines(docs, **limits).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("pos")).alias("dropped"))


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """Run-length form of a keep bitmap: start and length of each kept run."""
    starts = F.filter(dropped, lambda p, i: ~F.get(dropped, i - 1).eqNullSafe(p - 1))
    ends = F.filter(dropped, lambda p, i: ~F.get(dropped, i + 1).eqNullSafe(p + 1))
    runs = F.zip_with(
        F.array_prepend(ends, F.lit(-1)), F.array_append(starts, n_lines),
        lambda end, start: F.struct((end + 1).alias("start"), (start - end - 1).alias("length")))
    return F.filter(runs, lambda r: r["length"] > 0)


def dedup_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """The rows of ``docs`` with shared lines removed from text.

    Adds n_lines, n_dropped and keep_runs.
    """
    bitmaps = keep_bitmaps(docs, **limits)
    joined = docs.join(bitmaps, "doc_id", "left")
    out = joined.withColumn("_lines", text_lines()).withColumn("n_lines", F.size("_lines"))
    out = out.withColumn("keep_runs", F.when(
        F.col("dropped").isNotNull(), kept_runs(F.col("dropped"), F.col("n_lines"))).otherwise(
        F.array(F.struct(F.lit(0).alias("start"), F.col("n_lines").alias("length")))))
    left = F.flatten(F.transform(
        "keep_runs", lambda r: F.slice("_lines", r["start"] + 1, r["length"])))
    return (
        out.withColumn("text", F.when(F.col("dropped").isNull(), F.col("text"))
                       .otherwise(F.array_join(left, "\n")))
        .withColumn("n_lines", F.col("n_lines").cast("bigint"))
        .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint"))
        .select(*docs.columns, "n_lines", "n_dropped", "keep_runs")
    )


def line_dedup_job(spark, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the kept text of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "keep_runs")
