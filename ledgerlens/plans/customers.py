"""Customers: one record for each, and groups that buy alike."""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import line_value, money_sum
from ledgerlens.operators.components import components
from ledgerlens.session import default_workspace, stored
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import open_tables

MAX_EDITS = 2
SEGMENTS = 4
# k-means starts so often, as a single start can end in a poor grouping.
STARTS = 8


def comparable(name: str) -> Column:
    """A name in lower case, with single spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\x0b]+", " "))


def similar_names(names: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs (a, b) of ids whose ``name`` differs by few edits, within each ``contact``.

    Not all pairs are compared.  Cut a name into one part more than edits are
    allowed, and every similar name that is not shorter holds at least one part
    unchanged, at most ``max_edits`` characters away.  So names meet by their parts.
    """
    parts = max_edits + 1
    several = names.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    names = names.join(several, "contact", "left_semi").withColumn("size", F.length("name"))
    cut = names.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))).withColumn("length", F.col("size"))
    places = (
        names.withColumn("length", F.explode(F.sequence(F.greatest(F.lit(0), F.col("size") - max_edits), "size")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
    )
    begin, end = f"part * length div {parts}", f"(part + 1) * length div {parts}"
    text = lambda shift: F.expr(f"substring(name, {begin} + {shift} + 1, {end} - {begin})")
    keys = ["contact", "length", "part", "text"]
    places = places.filter(f"{begin} + shift >= 0").withColumn("text", text("shift"))
    met = cut.withColumn("text", text("0")).select(*keys, F.col("id").alias("a"), F.col("name").alias("name_a")).join(
        places.select(*keys, F.col("id").alias("b"), F.col("name").alias("name_b")).distinct(), keys)
    return (met.filter("a <> b").filter(F.levenshtein("name_a", "name_b", max_edits) >= 0)
            .select("a", "b").distinct())


def merge_customer_duplicates(customers: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Each customer with the first record of the same company.

    Customers with one contact and nearly the same name are one company, also
    if only a third record connects them.  Equal names are compared once.
    """
    rows = customers.select("id", F.when(comparable("contact_name") != "", comparable("contact_name")).alias("contact"),
                            comparable("company_name").alias("name"))
    # Customers without a contact stand for themselves.
    names = rows.filter("contact is not null").groupBy("contact", "name").agg(F.min("id").alias("first"))
    names = stored(names, "customer-names")
    roots = components(similar_names(names.withColumnRenamed("first", "id"), max_edits))
    mains = (
        rows.join(names, ["contact", "name"], "left").withColumn("node", F.coalesce("first", "id"))
        .join(roots, "node", "left").select(F.col("id").alias("customer_id"), F.coalesce("root", "node").alias("main_id"))
    )
    sizes = mains.groupBy("main_id").agg(F.count(F.lit(1)).alias("group_size"))
    return mains.join(sizes, "main_id").select("customer_id", "main_id", "group_size")


def customer_activity(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer with orders: days since the last one, their number and revenue."""
    revenue = items.groupBy("order_id").agg(money_sum(line_value()).alias("revenue"))
    per_customer = (
        orders.join(revenue, orders["id"] == revenue["order_id"], "left").groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"))
        .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    )
    return per_customer.select(
        "customer_id", F.datediff(per_customer.agg(F.max("last_order")).scalar(), "last_order").alias("days_since_last_order"),
        "orders", F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"))


def customer_segments(activity: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they buy.

    k-means on the logarithms of the three measures, each scaled to a standard
    deviation of one.  Of several starts the tightest grouping counts.  Segment 1
    has the highest mean revenue.  ``activity`` is computed once and stored.
    """
    activity = stored(activity, "customer-activity")
    measures = ["days_since_last_order", "orders", "revenue"]
    log = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in measures}
    logs = activity.select("*", *[x.alias(f"log_{m}") for m, x in log.items()])
    spread = logs.agg(*[f(f"log_{m}").alias(f"{n}_{m}") for m in measures for n, f in
                        (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    if spread[0] is None:
        return activity.withColumn("segment", F.lit(None).cast("int"))
    scaled = logs.select("*", *[
        ((F.col(f"log_{m}") - spread[f"mean_{m}"]) / (spread[f"sd_{m}"] or 1.0)).alias(f"z_{m}") for m in measures])
    rows = VectorAssembler(inputCols=[f"z_{m}" for m in measures], outputCol="features").transform(scaled)
    rows = rows.select(*activity.columns, "features")
    fits = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6).fit(rows) for seed in range(STARTS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    grouped = best.transform(rows)
    by_value = Window.orderBy(F.desc("mean"), "prediction")
    numbers = (grouped.groupBy("prediction").agg(F.avg("revenue").alias("mean"))
               .select("prediction", F.row_number().over(by_value).alias("segment")))
    return grouped.join(F.broadcast(numbers), "prediction").select(*activity.columns, "segment")


# Jobs reading the stored tables under a folder.

def merge_customer_duplicates_job(spark: SparkSession, tables_dir: str, max_edits: int = MAX_EDITS,
                                  workspace: str | None = None) -> DataFrame:
    """Merge duplicates, and write the customers that stay and the orders in their names."""
    folder = workspace or default_workspace(spark, tables_dir)
    t = open_tables(spark, tables_dir)
    customers, orders = t.current("customers"), t.current("sales_orders")
    merged = replace_table(merge_customer_duplicates(customers, max_edits), os.path.join(folder, "customer_groups"))
    mains = merged.select(F.col("main_id").alias("id")).distinct()
    replace_table(customers.join(mains, "id", "left_semi"), os.path.join(folder, "merged_customers"))
    moved = merged.filter("customer_id <> main_id").select("customer_id", "main_id")
    replace_table(orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("main_id", "customer_id"))
                  .select(*orders.columns), os.path.join(folder, "merged_sales_orders"))
    return merged


def customer_segments_job(spark: SparkSession, tables_dir: str, segments: int = SEGMENTS) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return customer_segments(customer_activity(t.current("customers"), t.current("sales_orders"),
                                               t.current("sales_order_items")), segments)
