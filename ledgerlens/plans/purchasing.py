"""Purchasing: supplier prices, first-in-first-out costs and replenishment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import line_value, money_sum
from ledgerlens.operators.running import running_sums
from ledgerlens.plans.demand import LABEL, demand_monthly
from ledgerlens.session import stored
from ledgerlens.sources.schemas import MONEY_SUM
from ledgerlens.sources.tables import open_tables

# Purchased units are looked up in blocks of this many, so that no task handles
# all sales of a product.
UNITS_PER_BLOCK = 10_000
# Monthly demand rows averaged into the expected demand.
DEMAND_ROWS = 3
SAFETY_FACTOR = 1.5


def supplier_price_variance(orders: DataFrame, items: DataFrame, products: DataFrame,
                            suppliers: DataFrame) -> DataFrame:
    """Per product and supplier, billed purchases against the current cost price.

    Lines without a price do not count; lines without an order form a group
    with a NULL supplier.  Lines are summed per price first, so that a hot
    product is a few rows when it meets the catalog.
    """
    per_price = (
        items.filter("unit_price is not null and product_id is not null")
        .join(orders.select(F.col("id").alias("order_id"), "supplier_id"), "order_id", "left")
        .groupBy("product_id", "supplier_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    )
    above = F.col("unit_price") > F.col("cost_price")
    return (
        per_price.join(products.select(F.col("id").alias("product_id"), "cost_price"), "product_id")
        .groupBy("product_id", "supplier_id")
        .agg(
            F.sum("n").alias("n_lines"),
            F.sum(F.when(above, F.col("n")).otherwise(0)).alias("n_above"),
            F.sum("units").alias("quantity"),
            money_sum(F.col("units") * F.col("unit_price")).alias("billed"),
            money_sum(F.col("units") * F.col("cost_price")).alias("at_cost"),
        )
        .join(suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name")),
              "supplier_id", "left")
        .select("product_id", "supplier_id", "supplier_name", "n_lines", "n_above", "quantity",
                "billed", "at_cost",
                (F.col("billed") - F.col("at_cost")).cast(MONEY_SUM).alias("variance"))
    )


def _queued(orders: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Lines with a dated order, a product and a positive quantity, with the order's day.

    They are stored, because running sums read them twice.
    """
    dated = orders.filter("order_date is not null").select(F.col("id").alias("order_id"), "order_date")
    lines = (
        items.filter("product_id is not null and quantity > 0").join(dated, "order_id")
        .select("id", "product_id", "order_date", "quantity", "unit_price")
    )
    return stored(lines, name)


def _in_blocks(lines: DataFrame) -> DataFrame:
    """Each line once for every block of units that it reaches into."""
    return lines.withColumn("block", F.explode(F.expr(
        f"sequence((last - quantity) div {UNITS_PER_BLOCK}, (last - 1) div {UNITS_PER_BLOCK})")))


def cost_sales_fifo(sales_orders: DataFrame, sales_items: DataFrame,
                    purchase_orders: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """Cost of each sales line at the prices paid, oldest purchases first.

    Purchased and sold units of a product queue by order date, then line id;
    the n-th sold unit costs what the n-th purchased unit did.  A line's cost
    is therefore what the product's first units cost up to the line's last
    unit, less the same up to the last unit of the line before.  Both are read
    off the purchase that covers the position, within blocks of units: one pass
    over purchases and sales, without pairing them.  Units beyond the last
    purchase have no cost.
    """
    bought = _queued(purchase_orders, purchase_items.filter("unit_price is not null"), "purchased-lines")
    bought = bought.withColumn("paid", (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM))
    bought = running_sums(bought, "product_id", "order_date", ["id"], {"last": "quantity", "spent": "paid"})
    sold = running_sums(_queued(sales_orders, sales_items, "sold-lines"), "product_id", "order_date", ["id"],
                        {"last": "quantity"})

    before = F.col("last") - F.col("quantity")
    start = F.greatest(before, F.col("block") * UNITS_PER_BLOCK)
    end = F.least("last", (F.col("block") + 1) * UNITS_PER_BLOCK)
    pieces = _in_blocks(bought).select(
        "product_id", "block", start.alias("position"),
        F.struct(start.alias("start"), end.alias("end"), "unit_price",
                 (F.col("spent") - F.col("paid") + (start - before) * F.col("unit_price"))
                 .cast(MONEY_SUM).alias("spent")).alias("piece"))
    parts = _in_blocks(sold).select(
        "product_id", "block", end.alias("position"), F.col("id").alias("line_id"), "quantity", "unit_price")

    # Units with a cost, and their cost, from the start of the block to the end of each part.
    block = Window.partitionBy("product_id", "block")
    so_far = (block.orderBy("position", F.col("piece").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A block without purchases lies beyond the last one.
    until = F.when(F.isnotnull("at"), F.least("position", "at.end"))
    parts = (
        pieces.unionByName(parts, allowMissingColumns=True)
        .withColumns({"at": F.last("piece", ignorenulls=True).over(so_far),
                      "opening": F.first("piece.spent", ignorenulls=True).over(so_far)})
        .filter("piece is null")
        .withColumns({"units": until - F.col("block") * UNITS_PER_BLOCK,
                      "cost": (F.col("at.spent") - F.col("opening")
                               + (until - F.col("at.start")) * F.col("at.unit_price")).cast(MONEY_SUM)})
    )
    own = lambda c: F.col(c) - F.coalesce(F.lag(c).over(block.orderBy("position")), F.lit(0))
    return (
        parts.withColumns({"units": own("units"), "cost": own("cost")})
        .groupBy("line_id", "product_id", "quantity", "unit_price")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("costed_quantity"),
             F.coalesce(money_sum("cost"), F.lit(0).cast(MONEY_SUM)).alias("cost"))
        .select("line_id", "product_id", "quantity", "costed_quantity", "cost",
                line_value().cast(MONEY_SUM).alias("revenue"))
    )


def plan_replenishment(products: DataFrame, movements: DataFrame, monthly: DataFrame,
                       purchase_orders: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """What to buy of each active product, from whom and at what price.

    The quantity covers the expected demand (the mean of the product's latest
    rows in ``monthly``) and 1.5 times the minimum stock, less the stock on
    hand.  Supplier and price come from the latest purchase line.
    """
    stock = movements.groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    latest = Window.partitionBy("product_id").orderBy(F.desc("month"))
    demand = (
        monthly.withColumn("_k", F.row_number().over(latest)).filter(F.col("_k") <= DEMAND_ROWS)
        .groupBy("product_id").agg(F.avg(LABEL).alias("expected_demand"))
    )
    suppliers = purchase_orders.filter("supplier_id is not null").select(
        F.col("id").alias("order_id"), "supplier_id", "order_date")
    last = (
        purchase_items.filter("unit_price is not null and product_id is not null").join(suppliers, "order_id")
        .groupBy("product_id")
        .agg(F.max(F.struct("order_date", "order_id", "id", "supplier_id", "unit_price")).alias("line"))
        .select("product_id", "line.supplier_id", F.col("line.unit_price").alias("last_price"))
    )
    needed = F.ceil(F.col("expected_demand") + SAFETY_FACTOR * F.coalesce("min_stock", F.lit(0))
                    - F.col("stock"))
    return (
        products.filter("is_active").select(F.col("id").alias("product_id"), "min_stock")
        .join(stock, "product_id", "left").join(demand, "product_id", "left")
        .fillna(0, ["stock"]).fillna(0.0, ["expected_demand"])
        .withColumn("order_quantity", needed).filter("order_quantity > 0")
        .join(last, "product_id", "left")
        .select("product_id", "stock", "expected_demand", "order_quantity", "supplier_id", "last_price",
                (F.col("order_quantity") * F.col("last_price")).cast(MONEY_SUM).alias("amount"))
    )


# Jobs reading the stored tables under a folder.

def supplier_price_variance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return supplier_price_variance(t.current("purchase_orders"), t.current("purchase_order_items"),
                                   t.current("products"), t.current("suppliers"))


def cost_sales_fifo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return cost_sales_fifo(t.current("sales_orders"), t.current("sales_order_items"),
                           t.current("purchase_orders"), t.current("purchase_order_items"))


def plan_replenishment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    monthly = demand_monthly(t.current("sales_orders"), t.current("sales_order_items"),
                             t.current("products"))
    return plan_replenishment(t.current("products"), t.current("inventory_movements"), monthly,
                              t.current("purchase_orders"), t.current("purchase_order_items"))
