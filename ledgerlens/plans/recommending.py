"""Which products each customer is likely to buy next.

Customers and products get short vectors of latent factors, learned from who
bought what and how often (MLlib's alternating least squares).  Products a
customer does not have yet are ranked by how well the two vectors agree.

Not every customer meets every product, which would grow with the square of the
data.  Products with similar vectors form groups, and the limits of a group say
how well any of its products can score.  A customer looks at the groups in that
order and stops when no other can hold a better product, so the result is exact.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import with_sequence
from ledgerlens.session import stored
from ledgerlens.sources.tables import open_tables

PER_CUSTOMER = 5
FACTORS = 8
ROUNDS = 12
# Weight of a repeated purchase against a product never bought, and how
# strongly long vectors are held back.
CONFIDENCE = 1.0
PENALTY = 0.1
SEED = 17
# Customers and products compared in one place, and products in a group.
CUSTOMERS_TOGETHER = 1 << 14
PRODUCTS_TOGETHER = 1 << 17
GROUP = 32


def purchases(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
              until: _dt.date | str | None = None) -> DataFrame:
    """Active products each customer has bought, with the number of lines.

    Every customer with a purchase has a row; one who bought only products
    that are no longer active has a single row without a product.  Orders
    dated ``until`` or later are left out.
    """
    if until is not None:
        orders = orders.filter(F.col("order_date") < F.lit(until).cast("date"))
    bought = (
        items.filter("quantity > 0").select("order_id", "product_id")
        .join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
        .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times"))
        .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id"), "is_active"), "product_id")
    )
    product = F.when(F.col("is_active"), F.col("product_id"))
    return (
        bought.groupBy("customer_id", product.alias("product_id")).agg(F.sum("times").alias("times"))
        .withColumn("_any", F.max("product_id").over(Window.partitionBy("customer_id")))
        .filter("product_id is not null or _any is null").drop("_any")
    )


def recommend_products(bought: DataFrame, n: int = PER_CUSTOMER) -> DataFrame:
    """The ``n`` best products for each customer in ``bought`` (see purchases).

    Only products that some other customer has bought are recommended, and
    fewer than ``n`` where there are no more of them.  A customer without an
    active product gets the products with the most buyers.
    """
    bought = stored(bought, "purchases")
    known = bought.filter("product_id is not null")
    popular = _most_bought(known, n)
    newcomers = bought.filter("product_id is null").select(
        "customer_id", F.posexplode(popular).alias("_at", "_product")).select(
        "customer_id", (F.col("_at") + 1).alias("rank"), "_product.product_id", "_product.score")
    if known.isEmpty():
        return newcomers

    # The solver wants small integers, whatever the ids are.
    customer = stored(with_sequence(known.select("customer_id").distinct(), ["customer_id"], "user", start=0),
                      "customer-numbers")
    product = stored(with_sequence(known.select("product_id").distinct(), ["product_id"], "item", start=0),
                     "product-numbers")
    ratings = stored(known.join(customer, "customer_id").join(product, "product_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.col("times").cast("float")), "ratings")
    model = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=PENALTY, implicitPrefs=True, alpha=CONFIDENCE,
                userCol="user", itemCol="item", ratingCol="times", seed=SEED).fit(ratings)

    ranked = best_products(model.userFactors, model.itemFactors, ratings, n)
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    best = (
        ranked.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= n)
        .join(customer, "user").join(product, "item")
    )
    return best.select("customer_id", "rank", "product_id", "score").unionByName(newcomers)


def best_products(users: DataFrame, items: DataFrame, owned: DataFrame, n: int) -> DataFrame:
    """Products (user, item, score) that include the ``n`` best for each user.

    ``users`` and ``items`` have an id, counted from 0, and a vector each.  Pairs
    (user, item) in ``owned`` are left out.
    """
    def blocks(vectors: DataFrame, size: int, *columns: str) -> DataFrame:
        """One row, in its own partition, for each ``size`` ids."""
        n_blocks = (vectors.agg(F.max("id")).first()[0] or 0) // size + 1
        return (vectors.withColumn("block", F.expr(f"int(id div {size})")).repartitionById(n_blocks, F.col("block"))
                .groupBy("block").agg(F.collect_list(F.struct("id", "features", *columns)).alias("rows")).select("rows"))

    owned = owned.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("owned"))
    users = users.join(owned, "id", "left").withColumn("owned", F.coalesce("owned", F.array().cast("array<int>")))
    return blocks(users, CUSTOMERS_TOGETHER, "owned").crossJoin(blocks(items, PRODUCTS_TOGETHER)).toDF(
        "users", "items").mapInArrow(_search(n), "user int, item int, score double")


def _search(n: int) -> Callable:
    def vectors(rows: pa.StructArray) -> np.ndarray:
        return rows.field("features").flatten().to_numpy().reshape(len(rows), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                users, items = (batch.column(c).slice(k, 1).flatten() for c in (0, 1))
                users, items = (pa.StructArray.from_arrays(x.flatten(), fields=list(x.type)) for x in (users, items))
                ids = items.field("id").to_numpy()
                order = np.argsort(ids)
                groups = ProductGroups(ids[order], vectors(items)[order], vectors(users))
                for at in range(0, len(users), 2000):
                    part = users.slice(at, 2000)
                    has = part.field("owned")
                    row = np.repeat(np.arange(len(part)), has.value_lengths().to_numpy())
                    item, score = groups.best(vectors(part), row, has.flatten().to_numpy(), n)
                    found = np.isfinite(score)
                    user = np.repeat(part.field("id").to_numpy(), found.sum(1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(user, pa.int32()), pa.array(item[found], pa.int32()),
                         pa.array(score[found], pa.float64())], ["user", "item", "score"])

    return search


class ProductGroups:
    """Products in groups of similar vectors, with the limits of each group.

    ``ids`` ascend.  The limits are taken along the main axes of the users'
    vectors, and groups are cut where scores differ most.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, users: np.ndarray):
        weight, axes = np.linalg.eigh(users.T.astype(float) @ users / len(users))
        self.axes, turned = axes, vectors @ axes
        spread = turned * np.sqrt(np.maximum(weight, 0))
        halvings = max(0, int(np.ceil(np.log2(len(ids) / GROUP))))
        # Groups have one size: the last places repeat products and never count.
        places = np.arange(-(-len(ids) // 2**halvings) * 2**halvings)[None]
        for _ in range(halvings):
            x = spread[places % len(ids)]
            widest = np.ptp(x, axis=1).argmax(1)
            x = np.take_along_axis(x, widest[:, None, None], 2)[:, :, 0]
            places = np.take_along_axis(places, x.argsort(1), 1).reshape(2 * len(places), -1)
        real = places < len(ids)
        places = places % len(ids)
        self.known, self.ids, self.vectors = ids, np.where(real, ids[places], -1), vectors[places]
        self.low, self.high = turned[places].min(1), turned[places].max(1)
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.group, self.place = np.zeros(len(ids), int), np.zeros(len(ids), int)
        self.group[places[real]], self.place[places[real]] = np.nonzero(real)

    def best(self, users: np.ndarray, row: np.ndarray, owned: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``n`` best products for each user, without
        ``owned`` (by ``row`` of users); scores of -inf where there are fewer."""
        at = np.minimum(np.searchsorted(self.known, owned), len(self.known) - 1)
        here = self.known[at] == owned
        row, group, place = row[here], self.group[at[here]], self.place[at[here]]
        item, score = np.full((len(users), n), -1), np.full((len(users), n), -np.inf)
        turned = users @ self.axes
        # The most that a group can score, and a little more for rounding.
        most = np.maximum(turned, 0) @ self.high.T + np.minimum(turned, 0) @ self.low.T
        most += 1e-5 * self.longest * np.linalg.norm(users, axis=1)[:, None]
        live = np.arange(len(users))
        while True:
            next_group = most.argmax(1)
            go = most[np.arange(len(live)), next_group] > score[live, -1]
            if not go.any():
                return item, score
            live, next_group, most = live[go], next_group[go], most[go]
            most[np.arange(len(live)), next_group] = -np.inf
            ids = self.ids[next_group]
            new = np.matmul(self.vectors[next_group], users[live][:, :, None])[:, :, 0].astype(float)
            new[ids < 0] = -np.inf
            line, seen = np.zeros(len(users), int), np.full(len(users), -1)
            line[live], seen[live] = np.arange(len(live)), next_group
            has = seen[row] == group
            new[line[row[has]], place[has]] = -np.inf
            ids, new = np.hstack([item[live], ids]), np.hstack([score[live], new])
            first = np.lexsort((ids, -new), axis=1)[:, :n]
            item[live], score[live] = np.take_along_axis(ids, first, 1), np.take_along_axis(new, first, 1)


def _most_bought(known: DataFrame, n: int):
    """The ``n`` products with the most buyers, as a constant array."""
    top = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).orderBy(
        F.desc("buyers"), "product_id").limit(n).collect()
    rows = [F.struct(F.lit(r.product_id).cast("bigint").alias("product_id"),
                     F.lit(r.buyers / top[0].buyers).alias("score")) for r in top]
    return F.array(*rows) if rows else F.array().cast("array<struct<product_id bigint, score double>>")


def recommend_products_job(spark: SparkSession, tables_dir: str, n: int = PER_CUSTOMER,
                           until: _dt.date | str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    bought = purchases(t.current("customers"), t.current("products"), t.current("sales_orders"),
                       t.current("sales_order_items"), until)
    return recommend_products(bought, n)
