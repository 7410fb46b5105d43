"""Sales at every level, their change from year to year, and a seasonal forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import line_value, money_sum, month_start
from ledgerlens.plans.demand import demand_monthly
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

LEVELS = ("month", "industry", "category")

# Weights of the newest month in a series' level, trend and season.
LEVEL_WEIGHT, TREND_WEIGHT, SEASON_WEIGHT = 0.2, 0.05, 0.2
YEAR = 12


def sales_by_all_levels(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales by month, industry and category with every subtotal.

    Customers and orders can't be added up from finer rows.  But an order has
    one month and one customer, and a customer one industry.  So lines are summed
    per order and category, of which one row stands for the order where categories
    are left out.  These rows then add up to a customer's figures, with and without
    months and categories, and only the sums of those, with and without industries,
    forget who the customer was.
    """
    known = customers.select(F.col("id").alias("customer_id"), "industry")
    heads = orders.select(F.col("id").alias("order_id"), "customer_id", month_start("order_date").alias("month")).join(
        known, "customer_id")
    per_order = (
        items.join(products.select(F.col("id").alias("product_id"), "category"), "product_id").join(heads, "order_id")
        .groupBy("order_id", "customer_id", *LEVELS).agg(F.sum("quantity").alias("quantity"), money_sum(line_value()).alias("revenue"))
        .withColumn("first", (F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1).cast("int"))
    )
    # A column left out of a set is null like an unknown industry; the bits of
    # grouping_id, one for each column from the right, tell them apart.
    sums = [F.sum("quantity").alias("quantity"), money_sum("revenue").alias("revenue")]
    buyer = ["customer_id", "industry"]
    sets = [[*buyer, *names] for names in ([], ["month"], ["category"], ["month", "category"])]
    no_category, no_month = F.col("left_out").bitwiseAND(1) > 0, F.col("left_out").bitwiseAND(2) > 0
    per_customer = per_order.groupingSets([[F.col(c) for c in names] for names in sets], *buyer, "month", "category").agg(
        F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("rows"), F.sum("first").alias("orders"), *sums
    ).withColumn("orders", F.when(no_category, F.col("orders")).otherwise(F.col("rows")))
    keys = ["left_out", "month", "category"]
    name = F.concat_ws(",", F.when(~no_month, "month"), F.when(F.col("no_industry") == 0, "industry"),
                       F.when(~no_category, "category"))
    return (
        per_customer.groupingSets([[F.col(c) for c in names] for names in (keys, [*keys, "industry"])], *keys, "industry").agg(
            F.grouping("industry").alias("no_industry"), F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), *sums)
        .withColumn("level", F.when(name == "", "total").otherwise(name))
        .select("level", *LEVELS, "customers", "orders", "quantity", "revenue")
    )


def revenue_bridge(products: DataFrame, orders: DataFrame, items: DataFrame, year: int | None = None) -> DataFrame:
    """Change in each product's revenue from the year before to ``year``.

    More units at the old price are the volume effect, what else changed is the
    price effect; a product sold in one of the years only is a range effect.
    Without a year, the latest one with orders counts.
    """
    last = F.lit(year) if year else orders.agg(F.max(F.year("order_date"))).scalar()
    dated = orders.withColumn("later", F.year("order_date") == last).filter(
        F.col("later") | (F.year("order_date") == last - 1)).select(F.col("id").alias("order_id"), "later")
    part = lambda later, value: F.sum(F.when(F.col("later") == later, value))
    value = F.col("quantity") * F.col("unit_price")
    none = F.lit(0).cast(MONEY_SUM)
    sold = (
        items.filter("unit_price is not null").join(dated, "order_id")
        .groupBy("product_id").agg(
            F.coalesce(part(False, F.col("quantity")), F.lit(0)).alias("u"),
            F.coalesce(part(True, F.col("quantity")), F.lit(0)).alias("v"),
            F.coalesce(part(False, value).cast(MONEY_SUM), none).alias("revenue_before"),
            F.coalesce(part(True, value).cast(MONEY_SUM), none).alias("revenue_after"))
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    )
    both = (F.col("u") > 0) & (F.col("v") > 0)
    # Cents in whole numbers, so that halves round exactly.
    twice = F.expr("2 * (v - u) * cast(100 * revenue_before as decimal(30,0))")
    cents = F.expr("if(twice < 0, -1, 1) * ((abs(twice) + u) div (2 * u))")
    change = F.col("revenue_after") - F.col("revenue_before")
    return (
        sold.withColumn("twice", twice)
        .withColumn("volume_effect", F.when(both, (cents.cast("decimal(30,0)") / 100).cast(MONEY_SUM)).otherwise(none))
        .withColumn("price_effect", F.when(both, (change - F.col("volume_effect")).cast(MONEY_SUM)).otherwise(none))
        .withColumn("range_effect", F.when(both, none).otherwise(change.cast(MONEY_SUM)))
        .select("product_id", "revenue_before", "revenue_after", "volume_effect", "price_effect", "range_effect")
    )


def seasonal_forecast(monthly: DataFrame) -> DataFrame:
    """Units of each product for the twelve months after the last.

    ``monthly`` holds units per product and month with sales.  A product's
    series, zeros included, is one short array, smoothed from its first year on:
    level, trend and each calendar month's deviation follow new months slowly.
    """
    index = F.year("month") * YEAR + F.month("month") - 1
    series = (
        monthly.groupBy("product_id", index.alias("index")).agg(F.sum("total_quantity").alias("units"))
        .groupBy("product_id").agg(F.min("index").alias("begin"), F.map_from_entries(
            F.collect_list(F.struct("index", "units"))).alias("known"))
        .withColumn("end", monthly.agg(F.max(index)).scalar()).filter(f"end - begin >= {YEAR - 1}")
        .withColumn("units", F.expr("transform(sequence(begin, end), i -> double(coalesce(known[i], 0)))"))
        .withColumn("start", F.expr(f"aggregate(slice(units, 1, {YEAR}), double(0), (s, y) -> s + y) / {YEAR}"))
    )
    # season[0] is that of the same month a year ago.
    level = f"{LEVEL_WEIGHT}D * (y - s.season[0]) + {1 - LEVEL_WEIGHT}D * (s.level + s.trend)"
    trend = f"{TREND_WEIGHT}D * (l - s.level) + {1 - TREND_WEIGHT}D * s.trend"
    season = f"{SEASON_WEIGHT}D * (y - l) + {1 - SEASON_WEIGHT}D * s.season[0]"
    smoothed = f"""aggregate(slice(units, {YEAR + 1}, size(units)),
        named_struct('level', start, 'trend', double(0), 'season', transform(slice(units, 1, {YEAR}), y -> y - start)),
        (s, y) -> transform(array({level}), l -> named_struct('level', l, 'trend', {trend},
            'season', concat(slice(s.season, 2, {YEAR - 1}), array({season}))))[0])"""
    return (
        series.withColumn("state", F.expr(smoothed))
        .select("product_id", "end", "state.level", "state.trend", F.posexplode("state.season").alias("ahead", "season"))
        .withColumn("index", F.expr("end + 1 + ahead"))
        .select("product_id", F.expr(f"make_date(index div {YEAR}, index % {YEAR} + 1, 1)").alias("month"),
                "level", "trend", "season",
                F.greatest(F.lit(0.0), F.expr("level + (ahead + 1) * trend + season")).alias("forecast"))
    )


# Jobs reading the stored tables under a folder.

def sales_by_all_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return sales_by_all_levels(t.current("customers"), t.current("products"), t.current("sales_orders"),
                               t.current("sales_order_items"))


def revenue_bridge_job(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return revenue_bridge(t.current("products"), t.current("sales_orders"), t.current("sales_order_items"), year)


def seasonal_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return seasonal_forecast(demand_monthly(t.current("sales_orders"), t.current("sales_order_items"),
                                            t.current("products")))
