"""Model evaluation metrics as aggregates over prediction frames.

All metrics are one distributed aggregate each; only the handful of result
numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINARY_LABELS = (0, 1)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, mean absolute error and root mean squared error; rows where either
    column is NULL are ignored, and both errors are NULL when n = 0."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    used = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return used.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row per class: support, predicted count and true positives."""
    counts = df.groupBy(F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))

    rows = []
    for cls in BINARY_LABELS:
        rows.append(
            counts.agg(
                F.lit(cls).alias("label"),
                total(F.col("_l") == cls).alias("support"),
                total(F.col("_p") == cls).alias("predicted"),
                total((F.col("_l") == cls) & (F.col("_p") == cls)).alias("correct"),
            )
        )
    return rows[0].unionByName(rows[1])


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class of a binary prediction.

    A ratio with a zero denominator is 0.  Values are unrounded.
    """
    c = _confusion(df, label, prediction)
    precision = _ratio(F.col("correct"), F.col("predicted"))
    recall = _ratio(F.col("correct"), F.col("support"))
    return (
        c.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")))
        .select(
            F.col("label").cast("int").alias("label"),
            "precision", "recall", "f1",
            F.col("support").cast("bigint").alias("support"),
        )
    )


def classification_summary(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy, macro average and support-weighted average of the report."""
    report = classification_report(df, label, prediction)
    total = F.sum("support")
    stats = report.agg(
        total.alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
    )
    n_all = df.agg(F.count(F.lit(1))).scalar()
    n_ok = df.agg(F.count_if(F.col(label) == F.col(prediction))).scalar()
    joined = stats.withColumn("_all", n_all).withColumn("_ok", n_ok)
    accuracy = _ratio(F.col("_ok"), F.col("_all"))
    null = F.lit(None).cast("double")
    def row(name, precision, recall, f1):
        return F.struct(F.lit(name).alias("average"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"),
                        F.col("n").cast("bigint").alias("support"))

    return joined.select(F.inline(F.array(
        row("accuracy", null, null, accuracy),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
    )))
