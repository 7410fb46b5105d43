"""Data quality checks over stored tables.

Each check is a set-level query that returns violations (or per-column
failure counts), never a row-by-row loop.  Counting checks read each table
once with one aggregate holding one conditional count per column; key checks
group by the key, which Spark aggregates partially before the shuffle, so a
value repeated in a third of all rows still costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import TABLES, spec


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_column_counts(df: DataFrame, table: str, conditions: dict[str, object],
                       extra: dict[str, object] | None = None) -> DataFrame:
    """One aggregate over ``df`` counting each column's condition, unpivoted
    to one row per column."""
    aggs = [F.count_if(cond).alias(col) for col, cond in conditions.items()]
    wide = df.agg(*aggs)
    stacked = wide.unpivot([], list(conditions), "column_name", "failures")
    out = stacked.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
    )
    if extra:
        mapping = F.create_map(*[x for k, v in extra.items() for x in (F.lit(k), F.lit(v))])
        out = out.withColumn("max_length", mapping[F.col("column_name")].cast("int"))
        out = out.select("table_name", "column_name", "max_length", "failures")
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, zeros included.

    ``tables`` maps table names to their stored rows (repeats included).
    """
    frames = []
    for name, df in tables.items():
        required = spec(name).required
        if required:
            frames.append(_per_column_counts(df, name, {c: F.col(c).isNull() for c in required}))
    return _union_all(frames)


def check_type_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per bounded string column: rows longer than the declared length.

    Length is in characters (code points); NULL never fails.
    """
    frames = []
    for name, df in tables.items():
        lengths = spec(name).lengths
        if lengths:
            conds = {c: F.length(F.col(c)) > n for c, n in lengths.items()}
            frames.append(_per_column_counts(df, name, conds, extra=lengths))
    return _union_all(frames)


def key_columns(name: str) -> tuple[str, ...]:
    return ("id",) + spec(name).natural_keys


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values occurring more than once in key columns: every id, product
    codes and invoice numbers.  Text compares exactly."""
    frames = []
    for name, df in tables.items():
        for column in key_columns(name):
            frames.append(
                repeated_values(df, column).select(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                    "n_records",
                )
            )
    return _union_all(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign key values that match no parent id.

    Child keys are counted per value first (partial aggregation absorbs hot
    keys), then anti-joined with the parent's ids.  Relationships whose parent
    is not supplied are skipped.
    """
    frames = []
    for name, df in tables.items():
        for column, parent in spec(name).foreign_keys.items():
            if parent not in tables:
                continue
            parent_ids = tables[parent].select(F.col("id").alias(column)).filter(
                F.col(column).isNotNull()
            )
            counts = (
                df.filter(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("n_records"))
            )
            frames.append(
                counts.join(parent_ids, column, "left_anti").select(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("bigint").alias("missing_key"),
                    "n_records",
                )
            )
    return _union_all(frames)


# Declared tests of the reporting layer: (table, column, test).  Source
# tables first, then staging models.
SOURCE_TESTS: tuple[tuple[str, str, str], ...] = (
    ("customers", "id", "not_null"), ("customers", "id", "unique"),
    ("products", "id", "not_null"), ("products", "id", "unique"),
    ("sales_orders", "id", "not_null"), ("sales_orders", "id", "unique"),
    ("sales_orders", "customer_id", "not_null"),
    ("sales_order_items", "id", "not_null"), ("sales_order_items", "id", "unique"),
    ("sales_order_items", "order_id", "not_null"),
    ("sales_order_items", "product_id", "not_null"),
    ("invoices", "id", "not_null"), ("invoices", "id", "unique"),
    ("invoices", "invoice_number", "not_null"), ("invoices", "invoice_number", "unique"),
    ("payments", "id", "not_null"), ("payments", "id", "unique"),
    ("payments", "invoice_id", "not_null"),
    ("inventory_movements", "id", "not_null"), ("inventory_movements", "id", "unique"),
    ("inventory_movements", "product_id", "not_null"),
    ("employees", "id", "not_null"), ("employees", "id", "unique"),
)
MODEL_TESTS: tuple[tuple[str, str, str], ...] = (
    ("stg_customers", "customer_id", "not_null"), ("stg_customers", "customer_id", "unique"),
    ("stg_products", "product_id", "not_null"), ("stg_products", "product_id", "unique"),
    ("stg_sales", "item_id", "not_null"), ("stg_sales", "item_id", "unique"),
    ("stg_sales", "order_id", "not_null"), ("stg_sales", "product_id", "not_null"),
    ("stg_sales", "customer_id", "not_null"),
)


def evaluate_tests(relations: Mapping[str, DataFrame],
                   tests: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Run declared not_null / unique tests; one row per test.

    not_null failures are rows with NULL; unique failures are distinct
    non-NULL values held by more than one row.  Tests of one relation share
    one pass for not_null and one aggregate per unique column.
    """
    frames = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, test in tests:
        by_table.setdefault(table, []).append((column, test))
    for table, checks in by_table.items():
        df = relations[table]
        nn = [c for c, t in checks if t == "not_null"]
        if nn:
            counted = _per_column_counts(df, table, {c: F.col(c).isNull() for c in nn})
            frames.append(counted.withColumn("test", F.lit("not_null")))
        for column in [c for c, t in checks if t == "unique"]:
            dupes = repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
            frames.append(
                dupes.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("failures").cast("bigint").alias("failures"),
                    F.lit("unique").alias("test"),
                )
            )
    return _union_all(frames).select(
        "table_name", "column_name", "test", "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(sources: Mapping[str, DataFrame], models: Mapping[str, DataFrame]) -> DataFrame:
    """All declared tests on source tables (as stored) and staging models."""
    return evaluate_tests(sources, SOURCE_TESTS).unionByName(evaluate_tests(models, MODEL_TESTS))


def all_table_names() -> list[str]:
    return list(TABLES)
