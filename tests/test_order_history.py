"""The history of orders is the same however its versions arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans.sql import sql_text
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming.order_history import (
    add_order_versions,
    orders_as_of,
    read_order_history,
    sales_order_history_job,
)
from tests.oracle import assert_same_rows, run_sql


def test_history_equals_sql_for_any_batches(spark, checked_dir, workdir):
    columns, want = run_sql(checked_dir, sql_text("sales_order_history"))
    whole = sales_order_history_job(spark, checked_dir, f"{workdir}/whole")
    assert whole.columns == columns
    assert_same_rows(whole.collect(), want)

    orders = Tables(spark, checked_dir).raw("sales_orders")
    part = F.pmod(F.xxhash64("id", "created_at"), F.lit(3))
    for k in (2, 0, 2, 1):  # one batch comes twice
        history = add_order_versions(orders.filter(part == k), f"{workdir}/parts", orders_per_range=500)
    assert_same_rows(history.collect(), want)


def versions(spark, *rows):
    given = spark.createDataFrame(rows, "id bigint, status string, created_at string")
    return given.select(
        "id", F.lit("2024-01-01").cast("date").alias("order_date"), F.lit(1).cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("employee_id"), "status", F.lit(None).cast("string").alias("notes"),
        F.col("created_at").cast("timestamp_ntz"))


def test_late_versions_take_their_place(spark, workdir):
    add_order_versions(versions(spark, (1, "open", "2024-01-01"), (1, "closed", "2024-01-09"), (7, "open", "2024-01-02")), workdir)
    add_order_versions(versions(spark, (1, "sent", "2024-01-05"), (None, "lost", "2024-01-05")), workdir)
    add_order_versions(versions(spark, (7, "open", "2024-01-02")), workdir)
    history = read_order_history(spark, workdir)
    spans = [(r.order_id, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()]
    assert sorted(spans) == [(1, "closed", 9, None), (1, "open", 1, 5), (1, "sent", 5, 9), (7, "open", 2, None)]
    for moment, want in {"2023-12-31": [], "2024-01-05": [(1, "sent"), (7, "open")], "2025-01-01": [(1, "closed"), (7, "open")]}.items():
        assert sorted((r.id, r.status) for r in orders_as_of(history, moment).collect()) == want


def test_latest_versions_are_the_current_rows(spark, checked_dir, workdir):
    history = sales_order_history_job(spark, checked_dir, workdir)
    current = Tables(spark, checked_dir).current("sales_orders")
    latest = history.filter("valid_to is null").withColumnsRenamed({"order_id": "id", "valid_from": "created_at"})
    assert_same_rows(latest.select(*current.columns).collect(), current.collect())
