"""Running sums that stay distributed when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, key: str, day: str, order: list[str],
                 sums: dict[str, str]) -> DataFrame:
    """Add, per ``key``, sums up to and including each row.

    Rows are ordered by ``day``, then by ``order``.  ``sums`` maps new columns
    to the columns that they add up.  Days are summed first, so a task orders
    one row per day of a key, or the rows of one day, but never all rows of a
    key.
    """
    days = df.groupBy(key, day).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, day, *[
        F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    within = (Window.partitionBy(key, day).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        df.join(days, [key, day])
        .withColumns({name: F.sum(c).over(within) + F.col(f"_{name}") for name, c in sums.items()})
        .drop(*[f"_{name}" for name in sums])
    )
