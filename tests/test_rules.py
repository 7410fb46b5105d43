"""Load rules, checks and edge cases on small rows built by the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import stock_status
from ledgerlens.operators import load_rules as rules
from ledgerlens.operators import quality
from ledgerlens.operators.encoding import apply_codes, category_codes
from ledgerlens.operators.metrics import (
    classification_report,
    classification_summary,
    regression_metrics,
)
from ledgerlens.plans import churn, demand, jobs, reconciliation, reports
from ledgerlens.plans.booking import derive_payments_job, post_inventory_ledger_job
from ledgerlens.sources.schemas import CUSTOMERS, SALES_ORDERS
from ledgerlens.sources.loader import load_raw_tables
from ledgerlens.sources.tables import Tables
from tests.oracle import assert_same_rows, run_sql

D = dt.date


def test_conform_fills_omitted_columns_and_keeps_explicit_nulls(spark):
    rows = spark.createDataFrame(
        [(1, "Acme Drilling", "mining", None, "12345.678"), (2, "Beta", None, "Ankara", "x")],
        "id int, company_name string, industry string, city string, credit_limit string",
    )
    out = rules.conform_table(rows, CUSTOMERS, "2025-01-01 00:00:00")
    assert out.columns == CUSTOMERS.columns
    assert [(f.name, f.dataType) for f in out.schema] == \
        [(f.name, f.dataType) for f in CUSTOMERS.schema]
    got = {r.id: r for r in out.collect()}
    assert got[1].country == "Turkey" and got[1].is_active is True
    assert got[1].city is None  # present and NULL stays NULL
    assert got[1].credit_limit == Decimal("12345.68")
    assert got[2].credit_limit is None  # not representable
    assert got[2].industry is None
    assert got[1].created_at == dt.datetime(2025, 1, 1)
    orders = rules.conform_table(spark.createDataFrame([(7, D(2024, 1, 2))], "id long, order_date date"),
                                 SALES_ORDERS, "2025-01-01 00:00:00")
    assert orders.first().status == "pending"


def test_line_totals_exact_and_overflow_fails(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 3, Decimal("10.25")), (2, 1, 1, -2, Decimal("1.10")), (3, 1, 1, 5, None)],
        "id long, order_id long, product_id long, quantity int, unit_price decimal(12,2)",
    )
    got = {r.id: r.total for r in rules.line_totals(lines).collect()}
    assert got == {1: Decimal("30.75"), 2: Decimal("-2.20"), 3: None}
    huge = spark.createDataFrame([(1, 1, 1, 1000, Decimal("9999999999.99"))], lines.schema)
    with pytest.raises(Exception):
        rules.line_totals(huge).collect()


def test_assign_ids_consecutive_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("id"),
                                      (F.col("id") % 13).alias("grp"))
    for parts in (1, 7, 31):
        out = rules.assign_ids(df.repartition(parts), ["grp", "id"], start=101)
        rows = out.orderBy("new_id").collect()
        assert [r.new_id for r in rows] == list(range(101, 5101))
        keys = [(r.grp, r.id) for r in rows]
        assert keys == sorted(keys)
    stored = spark.createDataFrame([(41,), (7,)], "id long")
    out = rules.assign_ids(df.limit(3), ["id"], start=rules.next_id(stored))
    assert sorted(r.new_id for r in out.collect()) == [42, 43, 44]


def test_derive_payments_by_exact_status(spark):
    inv = spark.createDataFrame(
        [(1, D(2024, 3, 1), Decimal("100.05"), "paid"), (2, D(2024, 3, 2), Decimal("0.05"), "partial"),
         (3, D(2024, 3, 3), Decimal("10.00"), "Paid"), (4, D(2024, 3, 4), Decimal("10.00"), None),
         (5, D(2024, 3, 5), Decimal("10.00"), "unpaid"), (6, D(2024, 3, 6), Decimal("33.33"), "partial")],
        "id long, due_date date, total_amount decimal(12,2), status string",
    )
    got = {r.invoice_id: r for r in rules.derive_payments(inv).collect()}
    assert set(got) == {1, 2, 6}
    assert got[1].amount == Decimal("100.05") and got[1].method in rules.PAYMENT_METHODS
    assert got[2].amount == Decimal("0.03") and got[2].method == "bank_transfer"  # half-up
    assert got[6].amount == Decimal("16.67")
    assert got[1].payment_date == D(2024, 3, 1)


def test_derive_payments_on_tables_matches_brute_force(spark, sf001):
    got = derive_payments_job(spark, sf001).collect()
    invoices = Tables(spark, sf001).current("invoices").collect()
    want = {}
    for i in invoices:
        if i.status == "paid":
            want[i.id] = i.total_amount
        elif i.status == "partial":
            want[i.id] = (i.total_amount * Decimal("0.5")).quantize(Decimal("0.01"), "ROUND_HALF_UP")
    assert {r.invoice_id: r.amount for r in got} == want


def test_post_inventory_ledger_matches_sql_and_sites(spark, sf001):
    got = post_inventory_ledger_job(spark, sf001)
    assert {r.warehouse_id for r in got.select("warehouse_id").distinct().collect()} <= {1, 2, 3, 4, 5}
    sql = """
    WITH so AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
         po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1)
    SELECT 'purchase_in', i.id, i.product_id, i.quantity, po.id, po.order_date
    FROM (SELECT DISTINCT * FROM purchase_order_items) i JOIN po ON i.order_id = po.id WHERE i.product_id IS NOT NULL
    UNION ALL
    SELECT 'sale_out', i.id, i.product_id, -i.quantity, so.id, so.order_date
    FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN so ON i.order_id = so.id WHERE i.product_id IS NOT NULL
    """
    _, want = run_sql(sf001, sql)
    cols = ["movement_type", "line_id", "product_id", "quantity", "reference_id", "movement_date"]
    assert_same_rows(got.select(*cols).collect(), want)


def test_stock_status_boundaries(spark):
    df = spark.createDataFrame(
        [(9, 10), (10, 10), (14, 10), (15, 10), (16, 10), (5, None), (-3, 0), (0, 0)],
        "current_stock long, min_stock int",
    )
    got = [r.s for r in df.select(stock_status().alias("s")).collect()]
    assert got == ["LOW", "WARNING", "WARNING", "OK", "OK", "OK", "LOW", "OK"]


def test_category_codes_sort_by_code_point_and_null(spark):
    df = spark.createDataFrame([("mining",), ("Mining",), (" mining",), ("mining ",), (None,),
                                ("oil_gas",), ("mining",)], "industry string")
    codes = {r.value: r.code for r in category_codes(df, "industry").collect()}
    assert codes == {" mining": 0, "Mining": 1, "mining": 2, "mining ": 3, "oil_gas": 4, None: -1}
    unseen = spark.createDataFrame([("quarrying",), (None,), ("Mining",)], "industry string")
    coded = apply_codes(unseen, "industry", category_codes(df, "industry"), "code")
    assert sorted(r.code for r in coded.collect()) == [-1, -1, 1]


def test_demand_lags_skip_months_without_sales(spark):
    monthly = spark.createDataFrame(
        [(D(2023, 1, 1), 1, 10), (D(2023, 2, 1), 1, 20), (D(2023, 5, 1), 1, 30), (D(2023, 9, 1), 1, 60),
         (D(2023, 1, 1), 2, 5)],
        "month date, product_id long, total_quantity long",
    )
    lags = {(r.month, r.product_id): r for r in demand.demand_lags(monthly).collect()}
    r = lags[(D(2023, 9, 1), 1)]
    assert (r.lag_1, r.lag_2, r.lag_3) == (30, 20, 10)
    roll = {(r.month, r.product_id): r.rolling_mean_3
            for r in demand.demand_rolling_mean(monthly).collect()}
    assert roll[(D(2023, 9, 1), 1)] == 20.0
    assert roll[(D(2023, 5, 1), 1)] is None and roll[(D(2023, 1, 1), 2)] is None


def test_churn_cutoff_is_calendar_months_and_strict(spark):
    summary = spark.createDataFrame(
        [(1, D(2024, 8, 31)), (2, D(2024, 2, 29)), (3, D(2024, 2, 28)), (4, None)],
        "customer_id long, last_order_date date",
    )
    got = {r.customer_id: r.churn for r in churn.churn_labels(summary).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1}


def test_metrics_zero_denominators_and_empty_input(spark):
    all_zero = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, prediction int")
    rep = {r.label: r for r in classification_report(all_zero, "label", "prediction").collect()}
    assert rep[1].precision == 0.0 and rep[1].recall == 0.0 and rep[1].f1 == 0.0
    assert rep[0].support == 2 and rep[1].support == 1
    summ = {r.average: r for r in classification_summary(all_zero, "label", "prediction").collect()}
    assert math.isclose(summ["accuracy"].f1, 2 / 3) and summ["accuracy"].precision is None
    empty = spark.createDataFrame([(None, 1.0)], "label double, prediction double")
    m = regression_metrics(empty, "label", "prediction").first()
    assert m.n == 0 and m.mae is None and m.rmse is None


def test_overdue_excludes_due_today_null_and_exact_paid(spark):
    invoices = spark.createDataFrame(
        [(1, "INV-1", 10, D(2024, 12, 31), Decimal("50.00"), "unpaid"),
         (2, "INV-2", 10, D(2025, 1, 1), Decimal("50.00"), "unpaid"),
         (3, "INV-3", 10, D(2024, 6, 1), Decimal("50.00"), None),
         (4, "INV-4", 10, D(2024, 6, 1), Decimal("50.00"), "paid"),
         (5, "INV-5", 10, D(2024, 6, 1), Decimal("50.00"), "Paid"),
         (6, "INV-6", 10, D(2024, 6, 1), Decimal("50.00"), "partial")],
        "id long, invoice_number string, order_id long, due_date date, total_amount decimal(12,2), status string",
    )
    orders = spark.createDataFrame([(10, 100, D(2024, 5, 1))], "id long, customer_id long, order_date date")
    customers = spark.createDataFrame([(100, "Acme")], "id long, company_name string")
    payments = spark.createDataFrame([(6, Decimal("50.00")), (5, Decimal("10.00"))],
                                     "invoice_id long, amount decimal(12,2)")
    got = reports.overdue_invoices(invoices, orders, customers, payments, "2025-01-01").collect()
    assert [(r.invoice_number, r.outstanding, r.days_overdue) for r in got] == [
        ("INV-5", Decimal("40.00"), 214), ("INV-1", Decimal("50.00"), 1)]


def test_quality_checks_count_planted_violations(spark):
    products = spark.createDataFrame(
        [(1, "DB-1", "Bit", "drill_bit"), (1, "DB-1", "Bit", "drill_bit"), (2, "DB-1", "x" * 256, None),
         (None, "DB-3", "Rod", "drill_rod")],
        "id long, code string, name string, category string",
    ).withColumns({"unit_price": F.lit(Decimal("1.00")).cast("decimal(12,2)"),
                   "cost_price": F.lit(None).cast("decimal(12,2)"), "unit": F.lit("kg")})
    nn = {r.column_name: r.failures for r in quality.check_not_null({"products": products}).collect()}
    assert nn == {"id": 1, "code": 0, "name": 0, "category": 1, "unit_price": 0, "cost_price": 4}
    tb = {r.column_name: r.failures for r in quality.check_type_bounds({"products": products}).collect()}
    assert tb["name"] == 1 and tb["code"] == 0
    uq = {(r.column_name, r.value): r.n_records for r in quality.check_unique({"products": products}).collect()}
    assert uq == {("id", "1"): 2, ("code", "DB-1"): 3}
    items = spark.createDataFrame([(1, 5, 1), (2, 5, 9), (3, 5, 9), (4, 5, None)],
                                  "id long, order_id long, product_id long")
    fk = quality.check_foreign_keys({"sales_order_items": items, "products": products}).collect()
    assert [(r.column_name, r.missing_key, r.n_records) for r in fk] == [("product_id", 9, 2)]


def test_approx_buyers_within_five_percent(spark, sf001):
    approx = {r.industry: r.approx_customers
              for r in reconciliation.approx_buyers_by_industry_job(spark, sf001).collect()}
    exact = {r.industry: r.customer_count for r in reports.revenue_by_industry_job(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_delay_percentiles_within_rank_error(spark, sf001):
    got = {r.name: r for r in reconciliation.supplier_delay_percentiles_job(spark, sf001).collect()}
    t = Tables(spark, sf001)
    delays = (t.current("purchase_orders")
              .filter("actual_delivery IS NOT NULL AND expected_delivery IS NOT NULL")
              .join(t.current("suppliers").select(F.col("id").alias("supplier_id"), "name"), "supplier_id")
              .select("name", F.datediff("actual_delivery", "expected_delivery").alias("d")).collect())
    by_name: dict[str, list[int]] = {}
    for r in delays:
        by_name.setdefault(r.name, []).append(r.d)
    assert got.keys() == by_name.keys()
    for name, values in by_name.items():
        values.sort()
        n = len(values)
        assert got[name].n_delays == n
        for q, v in ((0.5, got[name].median_delay), (0.9, got[name].p90_delay)):
            exact_rank = math.ceil(q * n)  # 1-based rank of the exact quantile
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_load_raw_tables_quarantines_and_reruns(spark, workdir):
    raw = os.path.join(workdir, "raw")
    store = os.path.join(workdir, "store")
    ts = dt.datetime(2024, 1, 1)
    spark.createDataFrame(
        [(1, "Acme", "mining", ts), (1, "Acme", "mining", ts), (2, None, "mining", ts),
         (3, "Dup A", "mining", ts), (3, "Dup B", "mining", ts), (4, "y" * 300, "mining", ts)],
        "id long, company_name string, industry string, created_at timestamp_ntz",
    ).write.parquet(os.path.join(raw, "customers.parquet"))
    spark.createDataFrame(
        [(10, D(2024, 1, 5), 1, ts), (11, D(2024, 1, 6), 99, ts), (12, D(2024, 1, 7), 1, ts)],
        "id long, order_date date, customer_id long, created_at timestamp_ntz",
    ).write.parquet(os.path.join(raw, "sales_orders.parquet"))
    tables = ("customers", "sales_orders")
    first = {r.table_name: tuple(r)[1:] for r in load_raw_tables(spark, raw, store, tables=tables).collect()}
    assert first["customers"] == (6, 1, 4, 0)
    assert first["sales_orders"] == (3, 2, 1, 0)
    again = {r.table_name: tuple(r)[1:] for r in load_raw_tables(spark, raw, store, tables=tables).collect()}
    assert again["customers"] == (6, 0, 4, 1)
    assert again["sales_orders"] == (3, 0, 1, 2)
    stored = spark.read.parquet(os.path.join(store, "customers.parquet"))
    assert stored.count() == 1 and stored.first().country == "Turkey"
    reasons = spark.read.parquet(os.path.join(store, "_quarantine")).filter(
        "table_name = 'sales_orders'").first().reasons
    assert reasons == ["customer_id has no parent in customers"]


def test_batch_jobs_publish_and_write_reports(spark, sf001, workdir):
    built = {r.model_name: r.row_count for r in
             jobs.build_models_job(spark, sf001, folder=os.path.join(workdir, "m")).collect()}
    assert built["mart_revenue"] == spark.table("mart_revenue").count()
    assert built["stg_sales"] == spark.sql("SELECT COUNT(*) FROM stg_sales").first()[0]
    again = {r.model_name: r.row_count for r in
             jobs.build_models_job(spark, sf001, folder=os.path.join(workdir, "m")).collect()}
    assert again == built
    out = os.path.join(workdir, "r")
    counts = {r.report_name: r.row_count for r in
              jobs.run_business_reports_job(spark, sf001, folder=out, as_of="2025-01-01").collect()}
    assert counts["top_customers"] == 10
    assert counts["overdue_invoices"] == reports.overdue_invoices_job(spark, sf001, "2025-01-01").count()
    written = spark.read.parquet(os.path.join(out, "monthly_gross_profit")).collect()
    assert [r.month for r in written] == sorted(r.month for r in written)


def test_reports_run_on_a_loaded_store_without_reduction(spark, sf001, workdir):
    from ledgerlens.sources.tables import StoredTables, Tables, open_tables

    store = os.path.join(workdir, "store")
    load_raw_tables(spark, sf001, store)
    stored = open_tables(spark, store)
    assert isinstance(stored, StoredTables)
    assert not isinstance(open_tables(spark, sf001), StoredTables)
    plan = stored.current("sales_orders")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    orders = stored.current("sales_orders")
    assert orders.count() == orders.select("id").distinct().count()
    # Reducing the stored rows again changes nothing.
    reduced = Tables(spark, store)

    def gross_profit(t):
        return reports.monthly_gross_profit(t.current("sales_orders"),
                                            t.current("sales_order_items"),
                                            t.current("products")).collect()

    assert_same_rows(gross_profit(stored), gross_profit(reduced), ordered=True)
    assert reports.stock_levels_job(spark, store).count() > 0


def test_default_reporting_date_is_the_books_close(spark, sf001):
    orders = Tables(spark, sf001).current("sales_orders")
    close = orders.select(reports.books_close_date(orders).alias("d")).first().d
    assert close == D(2025, 1, 1)
    by_default = reports.overdue_invoices_job(spark, sf001).collect()
    explicit = reports.overdue_invoices_job(spark, sf001, "2025-01-01").collect()
    assert_same_rows(by_default, explicit, ordered=True)


def test_append_batch_replaces_a_replayed_batch(spark, workdir):
    from ledgerlens.sources.sinks import append_batch, read_batches

    path = os.path.join(workdir, "appended")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    append_batch(rows, path, "007")
    append_batch(rows.limit(1), path, "008")
    again = append_batch(rows, path, "007")
    assert sorted(r.id for r in again.collect()) == [1, 2]
    labels = sorted(r.batch for r in read_batches(spark, path).select("batch").distinct().collect())
    assert len(labels) == 2
    assert read_batches(spark, path).count() == 3
