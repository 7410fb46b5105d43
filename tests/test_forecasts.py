"""Models tested as they are used: trained on the past, judged on what followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.plans import churn, demand
from ledgerlens.sources.tables import Tables


def test_backtest_trains_on_earlier_months_only(spark, sf0001):
    features = demand.demand_features_job(spark, sf0001)
    rows = {r.month: r for r in demand.backtest_demand_model(features, months=2).collect()}
    sizes = {r["month"]: r["count"] for r in features.groupBy("month").count().collect()}
    assert sorted(rows) == sorted(sizes)[-2:]
    for month, row in rows.items():
        assert row.n_test == sizes[month]
        assert row.n_train == sum(n for m, n in sizes.items() if m < month)
        assert 0 < row.mae <= row.rmse


def test_backtest_of_one_month_has_nothing_to_train_on(spark, sf0001):
    features = demand.demand_features_job(spark, sf0001)
    first = features.agg(F.min("month")).first()[0]
    assert demand.backtest_demand_model(features.filter(F.col("month") == first)).count() == 0


def test_features_compute_monthly_demand_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(category):
        seen.add(1)
        return category

    monthly = spark.range(40).selectExpr(
        "add_months(date'2024-01-01', int(id div 4)) as month", "id % 4 as product_id", "'p' as product_name",
        "string(id % 2) as category", "id as total_quantity")
    monthly = monthly.withColumn("category", F.udf(counted, "string").asNondeterministic()("category"))
    monkeypatch.setattr(demand, "_monthly", lambda *_: monthly)
    assert len(demand.demand_features_job(spark, "tables").collect()) == 28
    assert seen.value == 40


def test_future_churn_ignores_later_orders_in_training_rows(spark, sf0001):
    t = Tables(spark, sf0001)
    customers, orders, items = (t.current(n) for n in ("customers", "sales_orders", "sales_order_items"))
    day = dt.date(2024, 6, 30)
    columns = ["customer_id", "total_orders", "total_revenue", "last_order_date"]
    rows = churn.future_churn_rows(customers, orders, items, F.lit(day))
    past = churn.customer_order_summary(customers, orders.filter(F.col("order_date") <= F.lit(day)), items)
    assert sorted(rows.select(columns).collect()) == sorted(past.filter("total_orders > 0").select(columns).collect())
    later = {r.customer_id for r in orders.filter(F.col("order_date") > F.lit(day)).collect()}
    assert all(r.churn == (r.customer_id not in later) for r in rows.collect())


def test_silent_customers_score_higher_than_recent_ones(spark, sf001, workdir):
    t = Tables(spark, sf001)
    scored = churn.predict_future_churn(
        t.current("customers"), t.current("sales_orders"), t.current("sales_order_items"), workdir)
    risk = scored.agg(
        F.avg(F.when(F.col("days_since_last_order") > 183, F.col("churn_probability"))).alias("silent"),
        F.avg(F.when(F.col("days_since_last_order") <= 30, F.col("churn_probability"))).alias("recent"),
        F.min("churn_probability").alias("least"), F.max("churn_probability").alias("most")).first()
    assert 0 <= risk.least and risk.most <= 1 and risk.silent > risk.recent
    assert spark.read.parquet(f"{workdir}/*/holdout_report").count() == 2
