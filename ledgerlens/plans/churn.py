"""Customer churn: order summaries, labels, features and logistic regression.

Orders and lines are summed per customer before meeting the customer table,
so a customer with a large share of all orders is one row in that join.
The newest order date, which sets the churn cut-off, is a one-row aggregate
used as a scalar subquery.  Fitting is MLlib's distributed logistic
regression.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.encoding import apply_codes, category_codes
from ledgerlens.operators.metrics import classification_report, classification_summary
from ledgerlens.operators.splits import seeded_split
from ledgerlens.plans.reports import lines_per_order
from ledgerlens.session import checkpoint_dir, default_workspace, stored
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.sinks import latest_version, replace_table, save_version
from ledgerlens.sources.tables import open_tables

CHURN_MONTHS = 6
NO_ORDER_DAYS = 9999
FEATURES = ("credit_limit", "total_orders", "total_revenue", "avg_order_revenue",
            "days_since_last_order", "customer_lifetime_days", "industry_code", "city_code")
LABEL = "churn"
TEST_SIZE = 0.25
SEED = 42
MAX_ITER = 1000
# Order count at or below which the rule-based churn flag predicts churn.
RULE_MAX_ORDERS = 2


def customer_order_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per customer, active or not, with orders, revenue and dates.

    Orders without lines count as orders; revenue is NULL without lines.
    """
    lines = lines_per_order(items)
    per_customer = orders.join(lines, orders["id"] == lines["order_id"], "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
    )
    return (
        customers.select(F.col("id").alias("customer_id"), "industry", "city", "credit_limit")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "industry", "city", "credit_limit",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
            "total_revenue", "first_order_date", "last_order_date",
        )
    )


def churn_labels(summary: DataFrame, months: int = CHURN_MONTHS) -> DataFrame:
    """churn = 1 when a customer never ordered or last ordered strictly before
    the newest order in the data less ``months`` calendar months."""
    newest = summary.agg(F.max("last_order_date")).scalar()
    cutoff = F.add_months(newest, -months)
    churned = F.col("last_order_date").isNull() | (F.col("last_order_date") < cutoff)
    return summary.withColumn("global_max_order_date", newest).withColumn(
        LABEL, F.when(churned, 1).otherwise(0).cast("int")
    )


def churn_features(labelled: DataFrame, industry_codes: DataFrame,
                   city_codes: DataFrame) -> DataFrame:
    """The eight numeric features and the label, one row per customer."""
    df = apply_codes(labelled, "industry", industry_codes, "industry_code")
    df = apply_codes(df, "city", city_codes, "city_code")
    revenue = F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))
    return df.select(
        "customer_id",
        F.coalesce(F.col("credit_limit").cast("double"), F.lit(0.0)).alias("credit_limit"),
        "total_orders",
        revenue.alias("total_revenue"),
        (revenue / F.greatest(F.col("total_orders"), F.lit(1)).cast("double"))
        .alias("avg_order_revenue"),
        F.coalesce(F.datediff("global_max_order_date", "last_order_date"),
                   F.lit(NO_ORDER_DAYS)).cast("int").alias("days_since_last_order"),
        F.coalesce(F.datediff("last_order_date", "first_order_date"),
                   F.lit(0)).cast("int").alias("customer_lifetime_days"),
        "industry_code", "city_code", LABEL,
    )


def churn_split(features: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED,
                checkpoint_fallback: str | None = None) -> DataFrame:
    """Exact seeded split stratified by the churn label, keyed by customer."""
    return seeded_split(features, F.col("customer_id").cast("string"), test_size, seed,
                        stratum=LABEL, checkpoint_fallback=checkpoint_fallback)


def churn_pipeline(n_train: int) -> Pipeline:
    """Logistic regression with an L2 penalty of inverse strength 1 on the
    summed log-loss, on unscaled features.  MLlib averages the loss, so the
    same objective needs regParam = 1 / n_train."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=MAX_ITER,
                            regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True)
    return Pipeline(stages=[assembler, lr])


class ChurnRun:
    """Labels, features, split and model of one churn training run.

    The customer summaries are stored once for the dictionaries, the newest
    order date and the features, unless the caller has them already.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, workspace: str | None = None,
                 summary: DataFrame | None = None):
        self.spark = spark
        self.workspace = workspace or os.path.join(default_workspace(spark, tables_dir), "churn")
        chk = os.path.join(self.workspace, "checkpoints")
        checkpoint_dir(spark, chk)
        if summary is None:
            summary = stored(_summary(spark, tables_dir), "customer-summaries")
        self.industry_codes = category_codes(summary, "industry", checkpoint_fallback=chk)
        self.city_codes = category_codes(summary, "city", checkpoint_fallback=chk)
        self.features = churn_features(churn_labels(summary), self.industry_codes,
                                       self.city_codes)
        self.split = churn_split(self.features, checkpoint_fallback=chk).checkpoint()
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
            n_train = self.train.count()
            self._model = churn_pipeline(n_train).fit(self.train)
        return self._model

    def predictions(self) -> DataFrame:
        return self.model.transform(self.test).select(
            "customer_id", LABEL, F.col("prediction").cast("int").alias("prediction"))


def save_churn_model(spark: SparkSession, model: PipelineModel, folder: str, **tables: DataFrame) -> str:
    """Store the fitted pipeline and its tables together, as the latest version in ``folder``."""
    def write(version: str) -> None:
        model.write().save(os.path.join(version, "model"))
        for name, table in tables.items():
            replace_table(table, os.path.join(version, name))

    return save_version(spark, folder, write)


def train_churn_model(spark: SparkSession, tables_dir: str,
                      workspace: str | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Fit on the training rows, save the model, report per-class scores on
    the test rows."""
    run = ChurnRun(spark, tables_dir, workspace, summary)
    save_churn_model(spark, run.model, os.path.join(run.workspace, "saved"),
                     industry_codes=run.industry_codes, city_codes=run.city_codes)
    return classification_report(run.predictions(), LABEL, "prediction")


def score_churn_risk(spark: SparkSession, tables_dir: str, folder: str,
                     summary: DataFrame | None = None) -> DataFrame:
    """Score every current customer with the latest model saved in ``folder``.

    Values missing from the saved dictionaries get code -1.  ``summary`` holds
    the customer summaries, if the caller has them already.
    """
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no model saved in {folder}")
    model = PipelineModel.load(os.path.join(version, "model"))
    industry = spark.read.parquet(os.path.join(version, "industry_codes"))
    city = spark.read.parquet(os.path.join(version, "city_codes"))
    if summary is None:
        summary = _summary(spark, tables_dir)
    features = churn_features(churn_labels(summary), industry, city)
    scored = model.transform(features)
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def future_churn_rows(customers: DataFrame, orders: DataFrame, items: DataFrame,
                      as_of: Column) -> DataFrame:
    """Customers that ordered up to ``as_of``, summarised as if it were today.

    Their label says whether they have no later order.
    """
    past, later = orders.filter(F.col("order_date") <= as_of), orders.filter(F.col("order_date") > as_of)
    stayed = later.select("customer_id").distinct().withColumn("_stayed", F.lit(1))
    return (
        customer_order_summary(customers, past, items).filter("total_orders > 0")
        .join(stayed, "customer_id", "left")
        .withColumn("global_max_order_date", as_of)
        .withColumn(LABEL, F.when(F.col("_stayed").isNull(), 1).otherwise(0))
    )


def predict_future_churn(customers: DataFrame, orders: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Probability that each customer stops ordering in the next six months.

    The model learns from customers as they were six months before the newest
    order, and from who of them ordered since.  It is saved in ``folder`` with
    its dictionaries and ``holdout_report``, the scores per class on customers
    held out from fitting.
    """
    known = orders.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    last_day = F.lit(known.agg(F.max("order_date")).first()[0]).cast("date")
    everyone = customer_order_summary(customers, known, items)
    industry, city = (stored(category_codes(everyone, c), f"{c}-codes") for c in ("industry", "city"))
    rows = future_churn_rows(customers, known, items, F.add_months(last_day, -CHURN_MONTHS))
    split = stored(churn_split(churn_features(rows, industry, city)), "churn-rows")
    train = split.filter("not is_test")
    model = churn_pipeline(train.count()).fit(train)
    held_out = model.transform(split.filter("is_test")).select(LABEL, F.col("prediction").cast("int").alias("prediction"))
    save_churn_model(customers.sparkSession, model, folder, industry_codes=industry, city_codes=city,
                     holdout_report=classification_report(held_out, LABEL, "prediction"))
    now = churn_features(future_churn_rows(customers, known, items, last_day), industry, city)
    return model.transform(now).select("customer_id", "days_since_last_order",
                                       vector_to_array("probability")[1].alias("churn_probability"))


# Jobs reading the stored tables under a folder.

def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_order_summary(t.current("customers"), t.current("sales_orders"),
                                  t.current("sales_order_items"))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    chk = os.path.join(default_workspace(spark, tables_dir), "checkpoints")
    summary = _summary(spark, tables_dir)
    return churn_features(churn_labels(summary),
                          category_codes(summary, "industry", checkpoint_fallback=chk),
                          category_codes(summary, "city", checkpoint_fallback=chk))


def customer_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir)


def churn_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_labels(_summary(spark, tables_dir)).select(
        "customer_id", "last_order_date", "global_max_order_date", LABEL)


def churn_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def churn_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    chk = os.path.join(default_workspace(spark, tables_dir), "checkpoints")
    return churn_split(_features(spark, tables_dir), checkpoint_fallback=chk).select(
        "customer_id", LABEL, "is_test")


def _rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fixed rule to evaluate reports with: churn when orders are few."""
    return _features(spark, tables_dir).select(
        LABEL, F.when(F.col("total_orders") <= RULE_MAX_ORDERS, 1).otherwise(0).alias("prediction"))


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(_rule_predictions(spark, tables_dir), LABEL, "prediction")


def classification_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_summary(_rule_predictions(spark, tables_dir), LABEL, "prediction")


def churn_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ChurnRun(spark, tables_dir).predictions()


def train_churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_churn_model(spark, tables_dir)


def score_churn_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the saved model, training and saving one first if absent."""
    workspace = os.path.join(default_workspace(spark, tables_dir), "churn")
    folder = os.path.join(workspace, "saved")
    checkpoint_dir(spark, os.path.join(workspace, "checkpoints"))
    summary = stored(_summary(spark, tables_dir), "customer-summaries")
    if latest_version(spark, folder) is None:
        train_churn_model(spark, tables_dir, workspace, summary).collect()
    return score_churn_risk(spark, tables_dir, folder, summary)


def predict_future_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    folder = os.path.join(default_workspace(spark, tables_dir), "future_churn")
    return predict_future_churn(t.current("customers"), t.current("sales_orders"),
                                t.current("sales_order_items"), folder)
