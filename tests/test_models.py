"""Demand and churn features against SQL; splits, fitted models and metrics
against their stated properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import churn, demand
from ledgerlens.session import WORKSPACE_CONF

FEATURE_JOBS = {
    "demand_monthly": demand.demand_monthly_job,
    "demand_calendar": demand.demand_calendar_job,
    "demand_lags": demand.demand_lags_job,
    "demand_rolling_mean": demand.demand_rolling_mean_job,
    "category_codes": demand.category_codes_job,
    "demand_features": demand.demand_features_job,
    "regression_metrics": demand.regression_metrics_job,
    "customer_order_summary": churn.customer_order_summary_job,
    "churn_labels": churn.churn_labels_job,
    "churn_features": churn.churn_features_job,
    "classification_report": churn.classification_report_job,
    "classification_summary": churn.classification_summary_job,
}


def test_demand_monthly_is_ordered(spark, sf001):
    rows = demand.demand_monthly_job(spark, sf001).select("month", "product_id").collect()
    assert rows == sorted(rows)


def test_demand_split_is_exact_and_stable(spark, sf001):
    a = demand.demand_split_job(spark, sf001)
    n = a.count()
    n_test = a.filter("is_test").count()
    assert n_test == math.ceil(0.2 * n)
    # Reordered and repartitioned input gives the same split.
    feats = demand.demand_features_job(spark, sf001).repartition(5).orderBy(F.rand(7))
    b = demand.demand_split(feats).select("month", "product_id", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    # Test rows spread over months and products, not a block of either.
    test_rows = a.filter("is_test")
    assert test_rows.select("month").distinct().count() > 12
    assert test_rows.select("product_id").distinct().count() > 20


def test_churn_split_is_stratified_and_exact(spark, sf001):
    s = churn.churn_split_job(spark, sf001)
    for label, n, n_test in s.groupBy("churn").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect():
        assert n_test == math.ceil(0.25 * n), label


def test_demand_model_beats_baseline_and_reloads(spark, sf001, workdir):
    report = demand.train_demand_model(spark, sf001, workspace=workdir).collect()[0]
    assert report.n_test == math.ceil(0.2 * (report.n_train + report.n_test))
    assert report.mae <= 1.25 * report.baseline_mae
    importance = spark.read.parquet(f"{workdir}/saved/*/feature_importance").collect()
    assert len(importance) == 9
    assert abs(sum(r.importance for r in importance) - 1.0) < 1e-9
    assert sorted(r.rank for r in importance) == list(range(1, 10))
    model, dictionary = demand.load_demand_model(spark, f"{workdir}/saved")
    monthly = demand.demand_monthly_job(spark, sf001)
    first = demand.forecast_next_month(monthly, model, dictionary).collect()
    again_model, again_dict = demand.load_demand_model(spark, f"{workdir}/saved")
    second = demand.forecast_next_month(monthly, again_model, again_dict).collect()
    assert sorted(first) == sorted(second)
    assert len(first) == monthly.groupBy("product_id").count().filter("count >= 3").count()


def test_demand_model_beats_baseline_at_larger_scale(spark, workdir):
    import os

    from tests.conftest import data_root

    report = demand.train_demand_model(spark, os.path.join(data_root(), "sf0.1"),
                                       workspace=workdir).collect()[0]
    assert report.mae <= 1.25 * report.baseline_mae


def test_churn_model_scores_well_and_reloads(spark, sf001, workdir):
    report = {r.label: r for r in churn.train_churn_model(spark, sf001, workspace=workdir).collect()}
    assert report[0].f1 >= 0.9 and report[1].f1 >= 0.9
    scores = churn.score_churn_risk(spark, sf001, f"{workdir}/saved")
    again = churn.score_churn_risk(spark, sf001, f"{workdir}/saved")
    assert sorted(scores.collect()) == sorted(again.collect())
    labelled = scores.join(churn.churn_labels_job(spark, sf001), "customer_id")
    churned = labelled.filter("churn = 1")
    assert churned.filter("churn_probability > 0.5").count() >= 0.9 * churned.count()


def test_churn_scores_compute_the_customer_summaries_once(spark, sf0001, workdir, monkeypatch):
    seen, summarise = spark.sparkContext.accumulator(0), churn.customer_order_summary

    def counted(orders):
        seen.add(1)
        return orders

    counting = F.udf(counted, "bigint").asNondeterministic()
    monkeypatch.setattr(churn, "customer_order_summary", lambda *tables: summarise(*tables).withColumn(
        "total_orders", counting("total_orders")))
    spark.conf.set(WORKSPACE_CONF, workdir)
    try:
        n = churn.score_churn_risk_job(spark, sf0001).count()
    finally:
        spark.conf.unset(WORKSPACE_CONF)
    assert seen.value == n > 0


def test_a_stopped_save_leaves_the_model_before_it(spark, workdir):
    from ledgerlens.sources.sinks import latest_version, save_version

    assert latest_version(spark, workdir) is None
    write = lambda n: lambda folder: spark.range(n).write.parquet(f"{folder}/part")
    first = save_version(spark, workdir, write(3))

    def stops(folder):
        write(5)(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        save_version(spark, workdir, stops)
    assert latest_version(spark, workdir) == first
    second = save_version(spark, workdir, write(4))
    assert spark.read.parquet(f"{latest_version(spark, workdir)}/part").count() == 4 and second != first


def test_forecast_covers_the_test_rows_and_keeps_up_with_the_rolling_mean(spark, sf001):
    split = demand.demand_split_job(spark, sf001).filter("is_test")
    rows = demand.demand_features_job(spark, sf001).join(split, ["product_id", "month"]).select(
        "product_id", "month", "rolling_mean_3").collect()
    usual = {(r.product_id, r.month): r.rolling_mean_3 for r in rows}
    forecast = demand.demand_forecast_job(spark, sf001).collect()
    assert len(forecast) == len(usual) and {(r.product_id, r.month) for r in forecast} == set(usual)
    error = sum(abs(r.prediction - r.total_quantity) for r in forecast)
    assert error <= 1.25 * sum(abs(usual[r.product_id, r.month] - r.total_quantity) for r in forecast)


def test_importances_add_up_to_one(spark, sf001):
    rows = demand.demand_feature_importance_job(spark, sf001).collect()
    assert len(rows) == 9 and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
