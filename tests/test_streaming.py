"""Streams and incremental merges end equal to their batch counterparts,
whatever the split into batches, with restarts and repeated rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.operators.load_rules import post_inventory_ledger
from ledgerlens.plans import models, reports
from ledgerlens.plans.sql import sql_text
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming import incremental, ledger, monthly_profit, stock, unpaid
from tests.oracle import assert_same_rows, run_sql


def _land(df, folder, lo, hi):
    """Append rows with lo <= id < hi to ``folder`` as new files."""
    df.filter((F.col("id") >= lo) & (F.col("id") < hi)).coalesce(2).write.mode("append") \
        .parquet(folder)


def _chunks(spark, path):
    top = spark.read.parquet(path).agg(F.max("id")).first()[0]
    step = top // 3 + 1
    return [(0, step), (step, 2 * step), (2 * step, top + 1)]


def test_stream_stock_levels_with_restart(spark, sf001, workdir):
    raw = spark.read.parquet(os.path.join(sf001, "inventory_movements.parquet"))
    incoming = os.path.join(workdir, "inventory_movements")
    folder = os.path.join(workdir, "stock")
    (a, b, c) = _chunks(spark, os.path.join(sf001, "inventory_movements.parquet"))
    _land(raw, incoming, *a)
    _land(raw, incoming, *b)
    stock.stream_stock_levels(spark, incoming, sf001, folder, files_per_batch=1).collect()
    # The first chunk arrives again after the restart, with the last one.
    _land(raw, incoming, *a)
    _land(raw, incoming, *c)
    got = stock.stream_stock_levels(spark, incoming, sf001, folder, files_per_batch=1)
    want = reports.stock_levels_job(spark, sf001)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), ordered=True)


def test_stream_monthly_gross_profit_with_restart(spark, sf001, workdir):
    raw = spark.read.parquet(os.path.join(sf001, "sales_order_items.parquet"))
    incoming = os.path.join(workdir, "sales_order_items")
    folder = os.path.join(workdir, "profit")
    (a, b, c) = _chunks(spark, os.path.join(sf001, "sales_order_items.parquet"))
    _land(raw, incoming, *b)
    monthly_profit.stream_monthly_gross_profit(spark, incoming, sf001, folder).collect()
    _land(raw, incoming, *a)
    _land(raw, incoming, *b)
    _land(raw, incoming, *c)
    got = monthly_profit.stream_monthly_gross_profit(spark, incoming, sf001, folder,
                                                     files_per_batch=1)
    want = reports.monthly_gross_profit_job(spark, sf001)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), ordered=True)


def test_stream_inventory_ledger_posts_each_line_once(spark, sf001, workdir):
    sales = spark.read.parquet(os.path.join(sf001, "sales_order_items.parquet"))
    purchases = spark.read.parquet(os.path.join(sf001, "purchase_order_items.parquet"))
    s_in = os.path.join(workdir, "sales_order_items")
    p_in = os.path.join(workdir, "purchase_order_items")
    folder = os.path.join(workdir, "ledger")
    (a, b, c) = _chunks(spark, os.path.join(sf001, "sales_order_items.parquet"))
    _land(sales, s_in, *a)
    _land(purchases, p_in, 0, 10 ** 12)
    ledger.stream_inventory_ledger(spark, s_in, p_in, sf001, folder).collect()
    _land(sales, s_in, *b)
    _land(sales, s_in, *a)
    _land(sales, s_in, *c)
    _land(purchases, p_in, 0, 10 ** 12)
    got = ledger.stream_inventory_ledger(spark, s_in, p_in, sf001, folder, files_per_batch=1)
    t = Tables(spark, sf001)
    want = post_inventory_ledger(t.current("purchase_orders"), t.current("purchase_order_items"),
                                 t.current("sales_orders"), t.current("sales_order_items"))
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_incremental_mart_matches_full_mart_and_reruns(spark, sf001, workdir):
    t = Tables(spark, sf001)
    orders, items = t.current("sales_orders"), t.current("sales_order_items")
    customers, products = t.current("customers"), t.current("products")
    top = orders.agg(F.max("id")).first()[0]
    cuts = [0, top // 3, 2 * top // 3, top + 1]
    for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        batch = orders.filter((F.col("id") >= lo) & (F.col("id") < hi))
        lines = items.join(batch.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        mart = incremental.merge_batch(spark, workdir, f"{k}", batch, lines, customers, products)
        if k == 1:
            seen = mart.collect()
            # Merging the same batch again changes nothing.
            again = incremental.merge_batch(spark, workdir, f"{k}", batch, lines, customers,
                                            products)
            assert_same_rows(again.collect(), seen)
    want = models.mart_revenue_job(spark, sf001)
    assert mart.columns == want.columns
    assert_same_rows(mart.collect(), want.collect())
    assert sorted(r.batch for r in incremental.merged_batches(spark, workdir).collect()) == \
        ["0", "1", "2"]


def test_corrected_batches_leave_no_old_rows(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    orders, items = t.current("sales_orders"), t.current("sales_order_items")
    customers, products = t.current("customers"), t.current("products")
    early = orders.filter("order_date < '2023-07-01'")
    late = orders.filter("order_date >= '2023-05-01' and id % 2 = 0")

    def merge(batch, rows):
        lines = items.join(rows.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        return incremental.merge_batch(spark, workdir, batch, rows, lines, customers, products)

    merge("a", early)
    merge("b", late.filter("order_date < '2024-03-01'"))
    # The second batch comes again without two of its months, one of which no other batch has.
    corrected = late.filter("order_date < '2024-02-01' and month(order_date) <> 6")
    for _ in range(2):
        mart = merge("b", corrected)
        both = early.union(corrected.withColumn("id", -F.col("id")))
        lines = items.join(early.select(F.col("id").alias("order_id")), "order_id", "left_semi").unionByName(
            items.join(corrected.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .withColumn("order_id", -F.col("order_id")))
        want = incremental.batch_delta(both, lines, customers, products)
        assert_same_rows(mart.collect(), want.select(*mart.columns).collect())
    assert merge("b", corrected.filter("false")).agg(F.max("month")).first()[0] < dt.date(2023, 7, 1)


def test_published_versions_are_complete_and_pruned(spark, workdir):
    from ledgerlens.streaming.publish import latest_version, publish_version, read_published

    out = os.path.join(workdir, "published")
    written: list[int] = []
    for batch_id in range(5):
        publish_version(spark.range(batch_id + 1), out, batch_id, written)
    assert read_published(spark, out).count() == 5
    assert latest_version(spark, out) == f"{4:020d}"
    kept = sorted(n for n in os.listdir(out) if n.startswith("snapshot-"))
    assert kept == [f"snapshot-{3:020d}", f"snapshot-{4:020d}"]
    # Replaying the last batch rewrites its own version only.
    publish_version(spark.range(5), out, 4, written)
    assert read_published(spark, out).count() == 5


def test_stream_unpaid_invoices_with_late_payments_and_restart(spark, checked_dir, workdir):
    tables = {name: spark.read.parquet(os.path.join(checked_dir, f"{name}.parquet")) for name in ("invoices", "payments")}
    invoices, payments = (os.path.join(workdir, name) for name in tables)
    chunks = {name: _chunks(spark, os.path.join(checked_dir, f"{name}.parquet")) for name in tables}
    run = lambda: unpaid.stream_unpaid_invoices(
        spark, invoices, payments, os.path.join(workdir, "unpaid"), dt.date(2025, 1, 1), files_per_batch=2)
    _land(tables["payments"], payments, *chunks["payments"][2])  # before their invoices
    _land(tables["invoices"], invoices, *chunks["invoices"][0])
    early = run().count()
    _land(tables["payments"], payments, *chunks["payments"][0])
    _land(tables["invoices"], invoices, 0, 1 << 60)  # the first ones arrive again
    assert run().count() > 0 and early > 0
    _land(tables["payments"], payments, 0, 1 << 60)
    got = run()
    cols, want = run_sql(checked_dir, sql_text("stream_unpaid_invoices"))
    assert got.columns == cols
    assert_same_rows(got.collect(), want)
