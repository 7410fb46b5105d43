"""Column expressions shared by models, reports and features.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import MONEY, MONEY_SUM

# Stock status labels, in the order they are tested.
STOCK_LOW = "LOW"
STOCK_WARNING = "WARNING"
STOCK_OK = "OK"


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Value of an order line: quantity × unit price, a NULL price counting 0.

    int × decimal(12,2) is exact in Spark (decimal(23,2)); no rounding occurs.
    """
    return F.col(quantity) * F.coalesce(F.col(unit_price), F.lit(0).cast(MONEY))


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Stored line total: quantity × unit price as money.

    A NULL price gives a NULL total.  Under ANSI mode a product that does not
    fit decimal(12,2) raises an error instead of becoming NULL.
    """
    return (F.col(quantity) * F.col(unit_price)).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money expression, widened to decimal(38,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def month_start(date_col: str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(date_col), "month")


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as an exact decimal sum, cast to double, divided by a count."""
    return total.cast("double") / count.cast("double")


def stock_status(stock: str = "current_stock", minimum: str = "min_stock",
                 warn_factor_num: int = 3, warn_factor_den: int = 2) -> Column:
    """LOW below the minimum, WARNING below warn_factor × minimum, else OK.

    The warning factor (default 1.5) is applied as an exact fraction, stock ×
    den < minimum × num, so no floating-point rounding decides a boundary.
    Equality with the minimum is WARNING, equality with 1.5 × minimum is OK and
    a NULL minimum is OK.
    """
    s = F.col(stock).cast("decimal(38,0)")
    m = F.col(minimum).cast("decimal(38,0)")
    return (
        F.when(s < m, F.lit(STOCK_LOW))
        .when(s * warn_factor_den < m * warn_factor_num, F.lit(STOCK_WARNING))
        .otherwise(F.lit(STOCK_OK))
    )


def days_between(later: str, earlier: str) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(F.col(later), F.col(earlier))
