"""Merged customers equal a comparison of all pairs; segments are as tight as can be."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.plans import customers


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_groups(rows, max_edits):
    clean = lambda x: " ".join((x or "").lower().split())
    main = {i: i for i, _, _ in rows}
    for i, name, contact in rows:
        for j, other, whom in rows:
            if i < j and clean(contact) and clean(contact) == clean(whom) and edits(clean(name), clean(other)) <= max_edits:
                old, new = max(main[i], main[j]), min(main[i], main[j])
                main = {k: new if m == old else m for k, m in main.items()}
    return {(i, m, list(main.values()).count(m)) for i, m in main.items()}


def made_up(seed=3):
    """Made-up companies, some entered again with typing errors."""
    rng = random.Random(seed)
    names = [None, "", "a", "ab", "abc", "Öz Ltd", "öz  ltd "] + ["".join(rng.choices("abc ", k=rng.randint(1, 12))) for _ in range(40)]
    rows = []
    for i in range(140):
        name = list(rng.choice(names[1:]))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choices("abcX", k=rng.randint(0, 1))
        rows.append((i, "".join(name), rng.choice(["Ada", " ada", "Bo", "Cy", None, " "])))
    return rows


def test_duplicates_equal_all_pairs(spark):
    rows = made_up()
    table = spark.createDataFrame(rows, "id bigint, company_name string, contact_name string").repartition(4)
    for max_edits in (0, 2):
        got = customers.merge_customer_duplicates(table, max_edits).collect()
        assert {tuple(r) for r in got} == plain_groups(rows, max_edits)
    assert customers.merge_customer_duplicates(table.filter("false")).count() == 0


def test_orders_follow_merged_customers(spark, checked_dir, workdir):
    merged = customers.merge_customer_duplicates_job(spark, checked_dir, workspace=workdir)
    kept = spark.read.parquet(f"{workdir}/merged_customers")
    orders = spark.read.parquet(f"{workdir}/merged_sales_orders")
    assert kept.count() == merged.filter("customer_id = main_id").count() == merged.select("main_id").distinct().count()
    gone = merged.filter("customer_id <> main_id")
    assert orders.join(gone, "customer_id", "left_semi").isEmpty()
    assert orders.count() == orders.select("id").distinct().count()


def test_segments_are_tight_and_ordered_by_revenue(spark, sf0001):
    rows = customers.customer_segments_job(spark, sf0001).collect()
    x = np.log1p(np.array([[r.days_since_last_order, r.orders, max(0, float(r.revenue))] for r in rows]))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    segment = np.array([r.segment for r in rows])
    cost = lambda group: sum(((x[group == g] - x[group == g].mean(axis=0)) ** 2).sum() for g in set(group))
    best = np.inf
    rng = np.random.default_rng(1)
    for _ in range(60):
        centres = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(40):
            group = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(4)])
        best = min(best, cost(group))
    assert cost(segment) <= 1.02 * best
    means = [np.mean([float(r.revenue) for r in rows if r.segment == s]) for s in (1, 2, 3, 4)]
    assert means == sorted(means, reverse=True)


def test_equal_customers_have_no_spread(spark):
    same = spark.createDataFrame([(i, 0, 1) for i in range(9)], "customer_id bigint, days_since_last_order int, orders bigint")
    same = same.selectExpr("*", "cast(5 as decimal(38,2)) as revenue")
    assert {r.segment for r in customers.customer_segments(same).collect()} == {1}
    assert customers.customer_segments(same.filter("false")).count() == 0


def test_segments_compute_the_activity_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(orders):
        seen.add(1)
        return orders

    activity = spark.range(40).selectExpr(
        "id as customer_id", "int(id % 7) as days_since_last_order", "id % 5 as orders",
        "cast(id * id as decimal(38,2)) as revenue")
    activity = activity.withColumn("orders", F.udf(counted, "bigint").asNondeterministic()("orders"))
    assert customers.customer_segments(activity).count() == 40
    assert seen.value == 40
