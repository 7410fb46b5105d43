"""Demand forecasting: monthly product demand, lag features, boosted trees.

Extraction and feature building form one lazy plan.  Monthly demand is
summed per (month, product) before the product join, so the hottest product
is one row per month; the lag and rolling-mean windows then share one
partitioning and ordering (product, month), so they cost a single shuffle
and sort.  Model fitting is MLlib's distributed gradient-boosted trees; only
model parameters and metrics reach the driver.
"""

from __future__ import annotations

import os
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import month_start
from ledgerlens.operators.encoding import apply_codes, category_codes
from ledgerlens.operators.metrics import regression_metrics
from ledgerlens.operators.splits import seeded_split
from ledgerlens.session import checkpoint_dir, default_workspace, stored
from ledgerlens.sources.sinks import latest_version, replace_table, save_version
from ledgerlens.sources.tables import open_tables

LAGS = (1, 2, 3)
ROLLING_SIZE = 3
FEATURES = ("product_id", "month_num", "year", "quarter", "lag_1", "lag_2", "lag_3",
            "rolling_mean_3", "category_code")
LABEL = "total_quantity"
TEST_SIZE = 0.2
SEED = 42
N_TREES = 100
TREE_DEPTH = 4
LEARNING_RATE = 0.1
# MLlib fits each tree to the negative gradient of squared error, which is
# twice the residual, so its step size is half the usual learning rate.
MLLIB_STEP_SIZE = LEARNING_RATE / 2
# MLlib splits each feature among quantile bins.  Monthly demand runs from a
# few units to thousands for the busiest products, and coarse bins lump those
# together (test error 1.8x the rolling-mean baseline with 32 bins at 300k
# lines, 0.93x with 1024); fine bins approach exact split search.
MAX_BINS = 1024
# Months that a backtest predicts, and models that it fits at a time.
BACKTEST_MONTHS = 6
PARALLEL_FITS = 3


def _by_product():
    return Window.partitionBy("product_id").orderBy("month")


def demand_monthly(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per (order month, product); no status or active filter."""
    o = orders.select(F.col("id").alias("order_id"), month_start("order_date").alias("month"))
    per_month = (
        items.select("order_id", "product_id", "quantity")
        .join(o, "order_id", "inner")
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "category")
    return (
        per_month.join(p, "product_id", "inner")
        .select("month", "product_id", "product_name", "category", "total_quantity")
        .orderBy("month", "product_id")
    )


def calendar_columns(month: str = "month") -> list:
    return [
        F.month(month).alias("month_num"),
        F.year(month).alias("year"),
        F.quarter(month).alias("quarter"),
    ]


def demand_calendar(monthly: DataFrame) -> DataFrame:
    return monthly.select("month", "product_id", "total_quantity", *calendar_columns())


def lag_columns() -> list:
    w = _by_product()
    return [F.lag(LABEL, k).over(w).alias(f"lag_{k}") for k in LAGS]


def rolling_mean_column() -> F.Column:
    """Mean of the product's three preceding rows; NULL unless all exist."""
    frame = _by_product().rowsBetween(-ROLLING_SIZE, -1)
    return F.when(F.count(LABEL).over(frame) == ROLLING_SIZE,
                  F.avg(LABEL).over(frame)).alias(f"rolling_mean_{ROLLING_SIZE}")


def demand_lags(monthly: DataFrame) -> DataFrame:
    """Quantities of the product's previous 1, 2 and 3 rows (months without
    sales have no row and are skipped)."""
    return monthly.select("month", "product_id", LABEL, *lag_columns())


def demand_rolling_mean(monthly: DataFrame) -> DataFrame:
    return monthly.select("month", "product_id", LABEL, rolling_mean_column())


def demand_features(monthly: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Training rows with the nine features; rows lacking a full three-row
    history are dropped.  ``dictionary`` codes categories (see
    ``category_codes``) and must be built from all monthly rows."""
    featured = monthly.select(
        "month", "product_id", LABEL, "category", *calendar_columns(), *lag_columns(),
        rolling_mean_column(),
    )
    coded = apply_codes(featured, "category", dictionary, "category_code")
    return coded.dropna(subset=["lag_1", "lag_2", "lag_3", "rolling_mean_3"]).select(
        "month", "product_id", LABEL, "month_num", "year", "quarter", "lag_1", "lag_2", "lag_3",
        "rolling_mean_3", "category_code",
    )


def split_key() -> F.Column:
    return F.concat_ws(":", F.col("product_id").cast("string"),
                       F.date_format("month", "yyyy-MM-dd"))


def demand_split(features: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED,
                 checkpoint_fallback: str | None = None) -> DataFrame:
    """Exact seeded 80/20 split keyed by (product_id, month)."""
    return seeded_split(features, split_key(), test_size, seed,
                        checkpoint_fallback=checkpoint_fallback)


def demand_pipeline(seed: int = SEED) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                       maxIter=N_TREES, maxDepth=TREE_DEPTH, stepSize=MLLIB_STEP_SIZE,
                       maxBins=MAX_BINS, lossType="squared", seed=seed, checkpointInterval=10)
    return Pipeline(stages=[assembler, gbt])


class DemandRun:
    """Features, split and model of one demand training run.

    Monthly demand is stored once for the dictionary and the features.  The
    split frame is checkpointed before fitting, so every boosting iteration
    reads the same rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, workspace: str | None = None):
        t = open_tables(spark, tables_dir)
        self.spark = spark
        self.workspace = workspace or os.path.join(default_workspace(spark, tables_dir), "demand")
        chk = os.path.join(self.workspace, "checkpoints")
        checkpoint_dir(spark, chk)
        self.monthly = stored(demand_monthly(t.current("sales_orders"),
                                             t.current("sales_order_items"),
                                             t.current("products")), "monthly-demand")
        self.dictionary = category_codes(self.monthly, "category", checkpoint_fallback=chk)
        split = demand_split(demand_features(self.monthly, self.dictionary),
                             checkpoint_fallback=chk)
        self.split = split.checkpoint()
        self._model: PipelineModel | None = None

    @property
    def train(self) -> DataFrame:
        return self.split.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("is_test"))

    @property
    def model(self) -> PipelineModel:
        if self._model is None:
            self._model = demand_pipeline().fit(self.train)
        return self._model

    def predictions(self) -> DataFrame:
        return self.model.transform(self.test).select("product_id", "month", LABEL, "prediction")

    def importances(self) -> DataFrame:
        return feature_importance(self.spark, self.model)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The nine features ranked by split-gain importance (sums to 1)."""
    scores = model.stages[-1].featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    df = spark.createDataFrame(list(zip(FEATURES, [float(s) for s in scores])), schema)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return df.withColumn("rank", rank.cast("int"))


def save_demand_model(run: DemandRun, folder: str) -> str:
    """Store the fitted pipeline with its category dictionary and feature
    importances, together, as the latest version in ``folder``."""
    def write(version: str) -> None:
        run.model.write().save(os.path.join(version, "model"))
        replace_table(run.dictionary, os.path.join(version, "category_codes"))
        replace_table(run.importances(), os.path.join(version, "feature_importance"))

    return save_version(run.spark, folder, write)


def load_demand_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    """The latest model saved in ``folder`` and its category dictionary."""
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no model saved in {folder}")
    return (PipelineModel.load(os.path.join(version, "model")),
            spark.read.parquet(os.path.join(version, "category_codes")))


def train_demand_model(spark: SparkSession, tables_dir: str,
                       workspace: str | None = None) -> DataFrame:
    """Fit, evaluate against the rolling-mean baseline, and save the model.

    Returns one row: n_train, n_test, mae, rmse and baseline_mae.
    """
    run = DemandRun(spark, tables_dir, workspace)
    save_demand_model(run, os.path.join(run.workspace, "saved"))
    scored = run.predictions()
    metrics = regression_metrics(scored, LABEL, "prediction")
    baseline = regression_metrics(run.test, LABEL, "rolling_mean_3").select(
        F.col("mae").alias("baseline_mae"))
    n_train = run.train.agg(F.count(F.lit(1))).scalar()
    return metrics.select(
        n_train.cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_test"),
        "mae", "rmse",
        baseline.scalar().alias("baseline_mae"),
    )


def forecast_next_month(monthly: DataFrame, model: PipelineModel,
                        dictionary: DataFrame) -> DataFrame:
    """Predict each product's units for the month after its last sales month.

    The product's last three rows become lag_1..lag_3 (most recent first);
    products with fewer than three rows are skipped.
    """
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("month"))
    recent = monthly.withColumn("_k", F.row_number().over(latest_first)).filter(
        F.col("_k") <= len(LAGS))
    rows = recent.groupBy("product_id").agg(
        F.max(F.when(F.col("_k") == 1, F.col("month"))).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.first("category").alias("category"),
        *[F.max(F.when(F.col("_k") == k, F.col(LABEL))).alias(f"lag_{k}") for k in LAGS],
    ).filter(F.col("_n") == len(LAGS))
    rows = rows.withColumn("month", F.add_months("_last", 1)).select(
        "product_id", "month", "category", *calendar_columns(),
        *[F.col(f"lag_{k}") for k in LAGS],
        ((F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / F.lit(3.0)).alias("rolling_mean_3"),
    )
    coded = apply_codes(rows, "category", dictionary, "category_code")
    return model.transform(coded).select("product_id", "month", "prediction")


def backtest_demand_model(features: DataFrame, months: int = BACKTEST_MONTHS) -> DataFrame:
    """Error of the model in each of the latest months when trained on earlier ones only.

    One row per month, with the error of the rolling mean for comparison.
    The rows are written once; every fit reads its part of them, and a few
    fits run side by side, since each is a long chain of short jobs.
    """
    features = stored(features, "demand-features")
    sizes = features.groupBy("month").count().orderBy("month").collect()  # one row a month

    def test(k: int) -> DataFrame:
        month = F.lit(sizes[k]["month"])
        model = demand_pipeline().fit(features.filter(F.col("month") < month))
        scored = model.transform(features.filter(F.col("month") == month))
        return scored.select("month", F.lit(sum(r["count"] for r in sizes[:k])).cast("bigint").alias("n_train"),
                             (F.col("prediction") - F.col(LABEL)).alias("error"),
                             (F.col("rolling_mean_3") - F.col(LABEL)).alias("naive_error"))

    with ThreadPool(PARALLEL_FITS) as pool:
        tested = pool.map(inheritable_thread_target(features.sparkSession)(test),
                          range(max(1, len(sizes) - months), len(sizes)))
    if not tested:
        tested = [features.limit(0).select("month", *[F.lit(0).cast(t).alias(c) for c, t in (
            ("n_train", "bigint"), ("error", "double"), ("naive_error", "double"))])]
    return reduce(DataFrame.unionByName, tested).groupBy("month", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("naive_error")).alias("naive_mae"))


# Jobs reading the stored tables under a folder.

def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return demand_monthly(t.current("sales_orders"),
                          t.current("sales_order_items"), t.current("products"))


def demand_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _monthly(spark, tables_dir)


def demand_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_calendar(_monthly(spark, tables_dir))


def demand_lags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_lags(_monthly(spark, tables_dir))


def demand_rolling_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_rolling_mean(_monthly(spark, tables_dir))


def category_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    chk = os.path.join(default_workspace(spark, tables_dir), "checkpoints")
    return category_codes(_monthly(spark, tables_dir), "category", checkpoint_fallback=chk)


def demand_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand is stored once for the dictionary and the features."""
    chk = os.path.join(default_workspace(spark, tables_dir), "checkpoints")
    checkpoint_dir(spark, chk)
    monthly = stored(_monthly(spark, tables_dir), "monthly-demand")
    return demand_features(monthly, category_codes(monthly, "category", checkpoint_fallback=chk))


def demand_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    chk = os.path.join(default_workspace(spark, tables_dir), "checkpoints")
    return demand_split(demand_features_job(spark, tables_dir), checkpoint_fallback=chk) \
        .select("month", "product_id", "is_test")


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the rolling-mean baseline over all demand training rows."""
    return regression_metrics(demand_features_job(spark, tables_dir), LABEL, "rolling_mean_3")


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DemandRun(spark, tables_dir).predictions()


def demand_feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DemandRun(spark, tables_dir).importances()


def train_demand_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_demand_model(spark, tables_dir)


def forecast_next_month_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast with the saved model, training and saving one first if absent."""
    folder = os.path.join(default_workspace(spark, tables_dir), "demand", "saved")
    if latest_version(spark, folder) is None:
        train_demand_model(spark, tables_dir).collect()
    model, dictionary = load_demand_model(spark, folder)
    return forecast_next_month(_monthly(spark, tables_dir), model, dictionary)


def backtest_demand_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest_demand_model(demand_features_job(spark, tables_dir))
