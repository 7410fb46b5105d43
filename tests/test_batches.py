"""Second batches, replays and datasets whose folders share a name."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.plans.booking import book_sales_orders
from ledgerlens.session import default_workspace
from ledgerlens.sources.loader import append_table, classify_batch, load_raw_tables, read_stored
from ledgerlens.sources.schemas import spec
from ledgerlens.sources.sinks import append_batch, publish_views, read_batches
from ledgerlens.sources.tables import Tables


def test_datasets_with_one_folder_name_stay_apart(spark):
    assert default_workspace(spark, "/y1/erp") != default_workspace(spark, "/y2/erp")
    assert default_workspace(spark, "/y1/erp/") == default_workspace(spark, "/y1/erp")


def test_replayed_batch_leaves_only_its_new_rows(spark, workdir):
    path = os.path.join(workdir, "t")
    rows = spark.range(5)
    append_batch(rows, path, "007")
    append_batch(rows, path, "a b")
    assert rows.columns == ["id"] == rows.schema.names
    assert append_batch(rows.filter("id > 9"), path, "007").count() == 0
    assert {r.batch for r in read_batches(spark, path).collect()} == {"a b"}


def test_invoice_numbers_stay_unique_over_batches_and_replays(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    orders, items, products = (t.current(n) for n in ("sales_orders", "sales_order_items", "products"))
    early, late = orders.filter("id % 2 = 0"), orders.filter("id % 2 = 1")
    book = lambda part, name: book_sales_orders(
        spark, part, items.join(part.selectExpr("id AS order_id"), "order_id", "left_semi")
        .select(*items.columns), products, workdir, name)
    first = {r.order_id: r.invoice_number for r in book(early, "1").collect()}
    book(late, "2")
    again = {r.order_id: r.invoice_number for r in book(early, "1").collect()}
    assert again == first
    stored = read_batches(spark, os.path.join(workdir, "invoices"))
    assert stored.count() == stored.select("invoice_number").distinct().count() > len(first)
    lines = read_batches(spark, os.path.join(workdir, "priced_sales_lines"))
    assert lines.select("batch").distinct().count() == 2


def test_published_tables_are_seen_by_other_sessions(spark, workdir):
    publish_views(spark, {"published_numbers": spark.range(3)}, workdir)
    assert publish_views(spark, {"published_numbers": spark.range(4)}, workdir) == {"published_numbers": 4}
    assert spark.newSession().table("published_numbers").count() == 4
    spark.sql("DROP TABLE published_numbers")


def test_latest_version_of_a_resent_order_is_stored(spark, workdir):
    day = lambda n: dt.datetime(2024, 1, n)
    known = {"customers": spark.createDataFrame([(7,)], "id long"), "employees": spark.createDataFrame([(1,)], "id long")}

    def load(*rows):
        batch = spark.createDataFrame([(i, dt.date(2024, 1, 1), c, s, day(n)) for i, c, s, n in rows],
                                      "id long, order_date date, customer_id long, status string, created_at timestamp_ntz")
        counts = append_table(spark, batch, workdir, "sales_orders", parents=known)
        stored = {r.id: r.status for r in read_stored(spark, workdir, "sales_orders").collect()}
        return tuple(counts.values()), stored

    first = [(1, 7, "pending", 1), (1, 7, "confirmed", 3), (2, 7, "pending", 1), (3, 7, "a", 1), (3, 7, "b", 1)]
    assert load(*first) == ((5, 2, 2, 1), {1: "confirmed", 2: "pending"})
    assert load(*first) == ((5, 0, 2, 3), {1: "confirmed", 2: "pending"})
    # A late old version is skipped, a newer one replaces, a newer one of an unknown customer is refused.
    assert load((1, 7, "late", 2), (2, 7, "delivered", 5), (1, 99, "lost", 9)) == (
        (3, 1, 1, 1), {1: "confirmed", 2: "delivered"})
    assert read_stored(spark, workdir, "sales_orders").count() == 2


def test_parts_with_other_types_and_columns_load(spark, workdir):
    """Made-up extracts of one table, written over the years."""
    raw, store = os.path.join(workdir, "raw"), os.path.join(workdir, "store")
    path = os.path.join(raw, "customers.parquet")
    spark.sql("SELECT 1 AS id, 'Old' AS company_name, 'mining' AS industry, timestamp_ntz'2024-01-01 00:00:00' AS created_at"
              ).write.parquet(path)
    spark.sql("SELECT 2L AS id, 'New' AS company_name, 'mining' AS industry, string(NULL) AS country, 12.5D AS credit_limit, "
              "timestamp_ntz'2024-01-01 00:00:00' AS created_at").write.mode("append").parquet(path)
    counts = load_raw_tables(spark, raw, store, tables=("customers",)).first()
    assert tuple(counts)[1:] == (2, 2, 0, 0)
    rows = {r.id: (r.country, r.credit_limit) for r in read_stored(spark, store, "customers").collect()}
    assert rows[1][0] == "Turkey" and rows[2][0] is None and float(rows[2][1]) == 12.5


def test_rows_leave_quarantine_once_their_parent_is_there(spark, workdir):
    lines = spark.sql("SELECT 5L AS id, 9L AS order_id, 1L AS product_id, 2 AS quantity, 3.0 AS unit_price")
    products = spark.sql("SELECT 1L AS id")
    load = lambda orders: append_table(spark, lines, workdir, "sales_order_items",
                                       parents={"sales_orders": orders, "products": products})
    quarantine = lambda: spark.read.schema("row string, table_name string").parquet(os.path.join(workdir, "_quarantine"))
    assert load(spark.sql("SELECT 8L AS id"))["rows_quarantined"] == 1 and quarantine().count() == 1
    assert load(spark.sql("SELECT 9L AS id"))["rows_loaded"] == 1 and quarantine().count() == 0


def test_rows_of_a_batch_are_not_shuffled_by_their_parents(spark, capsys):
    table = spec("sales_order_items")
    lines = spark.range(20).selectExpr("id", "id % 4 AS order_id", "1L AS product_id", "1 AS quantity")
    batch = spark.createDataFrame([], table.schema).unionByName(lines, allowMissingColumns=True).select(*table.columns)
    parents = {"sales_orders": spark.range(3), "products": spark.range(3)}
    rows = classify_batch(batch, spark.createDataFrame([], table.schema), table, parents)
    rows.explain()
    assert "hashpartitioning(order_id" not in capsys.readouterr().out
    lost = rows.filter(F.array_contains("_load_reasons", "order_id has no parent in sales_orders"))
    assert sorted(r.id for r in lost.collect()) == [3, 7, 11, 15, 19]
