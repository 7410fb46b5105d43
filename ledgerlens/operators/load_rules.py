"""Load rules: typing incoming rows and deriving rows from order lines.

These are table-to-table operators.  Whatever a booking clerk would choose
(payment terms, invoice status, paid fraction, payment method, warehouse) is
either a parameter or an input column; where a value is free, it is derived
from a hash of the row's key so reruns produce the same rows.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import line_total, line_value, money_sum
from ledgerlens.operators.sequence import with_sequence
from ledgerlens.sources.schemas import MONEY, TableSpec

# The stock sites movements are posted to when no site is given.
WAREHOUSE_SITES = (1, 2, 3, 4, 5)
# Payment methods a fully paid invoice may be settled with.
PAYMENT_METHODS = ("bank_transfer", "cheque", "cash")
INVOICE_PREFIX = "INV-"
FIRST_INVOICE_NUMBER = 1000


def _literal(value: object, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return F.lit(Decimal(str(value))).cast(dtype)
    return F.lit(value).cast(dtype)


def conform_table(rows: DataFrame, table: TableSpec,
                  load_ts: _dt.datetime | str | Column | None = None) -> DataFrame:
    """Cast a batch to the declared types and fill omitted columns.

    A column missing from the batch takes its declared default, ``created_at``
    takes ``load_ts`` (default: the current local time) and any other
    missing column is NULL.  A column present with NULL stays NULL; strings
    are kept as given.  A value that cannot be represented in its declared
    type becomes NULL (``try_cast``), so one bad cell does not fail a load.
    """
    present = set(rows.columns)
    if load_ts is None:
        ts = F.localtimestamp()
    elif isinstance(load_ts, Column):
        ts = load_ts
    else:
        ts = F.lit(str(load_ts))
    out = []
    for field in table.schema.fields:
        name, dtype = field.name, field.dataType
        if name in present:
            src = F.col(name)
            col = src if rows.schema[name].dataType == dtype else src.try_cast(dtype)
        elif name == "created_at":
            col = ts.cast(dtype)
        elif name in table.defaults:
            col = _literal(table.defaults[name], dtype)
        else:
            col = F.lit(None).cast(dtype)
        out.append(col.alias(name))
    return rows.select(*out)


def assign_ids(rows: DataFrame, order: list[str | Column], start: int | Column = 1,
               column: str = "new_id", checkpoint_fallback: str | None = None) -> DataFrame:
    """Give rows consecutive keys from ``start`` in ``order``.

    ``start`` is typically one more than the largest stored id.  The numbers
    have no gap or repeat whatever the data's partitioning.
    """
    return with_sequence(rows, order, column=column, start=start,
                         checkpoint_fallback=checkpoint_fallback)


def next_id(stored: DataFrame, column: str = "id") -> Column:
    """One more than the largest stored key, 1 for an empty table, as a column.

    The value comes from a one-row aggregate, used through a scalar subquery
    so the largest key is computed once.
    """
    top = stored.agg(F.coalesce(F.max(column), F.lit(0)).alias("_top"))
    return top.select((F.col("_top") + 1).alias("_next")).scalar()


def line_totals(lines: DataFrame) -> DataFrame:
    """Add ``total`` = quantity × unit_price as money.

    A NULL price gives NULL; zero and negative quantities are kept.  A
    total that does not fit decimal(12,2) fails the job (ANSI mode).
    """
    return lines.withColumn("total", line_total())


def price_order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Stamp each sales line with its product's current list price.

    Lines with a NULL or unknown product give no row.  The product table is
    joined without a hint: it is broadcast when measured small, and a hot
    product on the line side is split by adaptive skew-join handling
    otherwise.
    """
    price = products.select(F.col("id").alias("product_id"),
                            F.col("unit_price").alias("list_price"))
    return (
        items.select("id", "order_id", "product_id", "quantity")
        .join(price, "product_id", "inner")
        .select(
            "id",
            "order_id",
            "product_id",
            "quantity",
            F.col("list_price").alias("unit_price"),
        )
        .withColumn("total", line_total())
    )


def derive_invoices(orders: DataFrame, lines: DataFrame, terms_days: int | str = 30,
                    status: str | Column = "unpaid",
                    first_number: int | Column = FIRST_INVOICE_NUMBER,
                    amount: Column | None = None,
                    checkpoint_fallback: str | None = None) -> DataFrame:
    """One invoice per order that has at least one line.

    ``total_amount`` sums the order's lines (``amount``, default quantity ×
    unit_price with a NULL price counting 0).  The invoice is issued on the
    order date and due ``terms_days`` later; ``terms_days`` may name a column
    of ``orders`` holding per-order terms.  Numbers run from
    ``first_number`` in ascending order id over the invoiced orders only.
    Lines are summed per order before the join, so the join is one-to-one.
    """
    value = amount if amount is not None else line_value()
    per_order = lines.groupBy("order_id").agg(money_sum(value).alias("_amount"))
    terms = F.col(terms_days) if isinstance(terms_days, str) else F.lit(terms_days)
    status_col = status if isinstance(status, Column) else F.lit(status)
    invoiced = (
        orders.select(F.col("id").alias("order_id"), "order_date",
                      *([terms_days] if isinstance(terms_days, str) else []))
        .join(per_order, "order_id", "inner")
        .select(
            "order_id",
            F.col("order_date").alias("issue_date"),
            F.date_add(F.col("order_date"), terms.cast("int")).alias("due_date"),
            F.col("_amount").cast(MONEY).alias("total_amount"),
            status_col.cast("string").alias("status"),
        )
    )
    numbered = with_sequence(invoiced, ["order_id"], column="_n", start=first_number,
                             checkpoint_fallback=checkpoint_fallback)
    return numbered.select(
        F.concat(F.lit(INVOICE_PREFIX), F.col("_n").cast("string")).alias("invoice_number"),
        "order_id", "issue_date", "due_date", "total_amount", "status",
    )


def _pick(values: tuple, key: Column) -> Column:
    """A repeatable choice among ``values`` driven by a hash of ``key``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(F.xxhash64(key), F.lit(len(values))) + 1).cast("int"))


def derive_payments(invoices: DataFrame, fraction: float | str | Column = 0.5,
                    method: str | Column | None = None) -> DataFrame:
    """The payment rows each invoice's status implies.

    Exactly 'paid' gives the full amount; exactly 'partial' gives amount ×
    ``fraction`` rounded half-up to cents, by bank transfer; anything else
    (NULL, 'Paid', 'PAID', 'unpaid') gives no row.  Payments are dated on the
    due date.  A paid invoice's method is ``method`` (a column or literal) or
    a repeatable pick among the known methods.
    """
    if isinstance(fraction, Column):
        frac = fraction
    elif isinstance(fraction, str):
        frac = F.col(fraction)
    else:
        frac = F.lit(Decimal(str(fraction)))
    if method is None:
        paid_method = _pick(PAYMENT_METHODS, F.col("id"))
    elif isinstance(method, Column):
        paid_method = method
    else:
        paid_method = F.lit(method)
    status = F.col("status")
    amount = (
        F.when(status == "paid", F.col("total_amount"))
        .otherwise(F.round(F.col("total_amount") * frac, 2))
    )
    return invoices.filter(status.isin("paid", "partial")).select(
        F.col("id").alias("invoice_id"),
        F.col("due_date").alias("payment_date"),
        amount.cast(MONEY).alias("amount"),
        F.when(status == "paid", paid_method).otherwise(F.lit("bank_transfer")).alias("method"),
    )


def _site(movement_type: str) -> Column:
    return _pick(WAREHOUSE_SITES, F.concat_ws(":", F.lit(movement_type), F.col("id").cast("string")))


def _movements(orders: DataFrame, lines: DataFrame, movement_type: str, sign: int) -> DataFrame:
    heads = orders.select(F.col("id").alias("order_id"), "order_date")
    qty = F.col("quantity") if sign > 0 else -F.col("quantity")
    return (
        lines.filter(F.col("product_id").isNotNull())
        .join(heads, "order_id", "inner")
        .select(
            F.lit(movement_type).alias("movement_type"),
            F.col("id").alias("line_id"),
            "product_id",
            _site(movement_type).cast("bigint").alias("warehouse_id"),
            qty.cast("int").alias("quantity"),
            F.col("order_id").alias("reference_id"),
            F.col("order_date").alias("movement_date"),
        )
    )


def purchase_movements(purchase_orders: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """purchase_in movements (+quantity) of purchase lines, on the order date."""
    return _movements(purchase_orders, purchase_lines, "purchase_in", +1)


def sale_movements(sales_orders: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """sale_out movements (-quantity) of sales lines, on the order date."""
    return _movements(sales_orders, sales_lines, "sale_out", -1)


def post_inventory_ledger(purchase_orders: DataFrame, purchase_lines: DataFrame,
                          sales_orders: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Stock movements implied by order lines: both feeds in one ledger.

    Every status posts.  Movements are dated on the order date, not the
    delivery date.  Each line is joined to its unique order, so no key is hot.
    """
    return purchase_movements(purchase_orders, purchase_lines).unionByName(
        sale_movements(sales_orders, sales_lines)
    )


def serviceable_items(items: DataFrame, products: DataFrame, category: str = "machine",
                      limit: int = 40) -> DataFrame:
    """Sold lines of products in ``category`` (exact), the ``limit`` lowest ids.

    The category filter reaches the product scan, the semi-join keeps lines
    of matching products, and the ordered limit is planned as a bounded
    per-task top-k.
    """
    wanted = products.filter(F.col("category") == category).select(
        F.col("id").alias("product_id")
    )
    return (
        items.join(wanted, "product_id", "left_semi")
        .select("id")
        .orderBy("id")
        .limit(limit)
    )
