"""SQL access: the stored tables as SQL views, SQL extracts, and JDBC reads.

Analysts and BI tools ask for data in SQL.  ``register_tables`` exposes every
stored table to the session's SQL under its own name (current rows, so
repeats and superseded versions never leak into a query), and
``sql_extract`` runs a query over them; Catalyst plans it exactly like the
DataFrame jobs.  ``read_jdbc`` reads a table of a live database in parallel
ranges of a numeric key instead of through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SITE_TABLES, TABLES
from ledgerlens.sources.sinks import path_exists
from ledgerlens.sources.tables import open_tables, table_path

# Units sold per product and month, the extract that demand models train on.
DEMAND_EXTRACT = """
SELECT CAST(trunc(o.order_date, 'month') AS date) AS month, p.id AS product_id,
       p.name AS product_name, p.category, SUM(i.quantity) AS total_quantity
FROM sales_order_items i
JOIN sales_orders o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id
GROUP BY 1, 2, 3, 4
ORDER BY month, product_id
"""


def register_tables(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Register the current rows of each table in the folder as a temporary
    view; returns the view names."""
    t = open_tables(spark, tables_dir)
    names = []
    for name in TABLES | SITE_TABLES:
        if not path_exists(spark, table_path(tables_dir, name)):
            continue
        view = f"{prefix}{name}"
        t.current(name).createOrReplaceTempView(view)
        names.append(view)
    return names


def sql_extract(spark: SparkSession, query: str, tables_dir: str | None = None) -> DataFrame:
    """The result of a SQL query as a lazy DataFrame.

    With ``tables_dir`` the stored tables under it are registered first.
    """
    if tables_dir is not None:
        register_tables(spark, tables_dir)
    return spark.sql(query)


def sql_extract_job(spark: SparkSession, tables_dir: str, query: str = DEMAND_EXTRACT) -> DataFrame:
    """Rows of any SQL query over the tables; without one, the demand extract."""
    return sql_extract(spark, query, tables_dir)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` from a database in ``num_partitions`` parallel ranges of
    ``partition_column`` between the bounds (rows outside them still land
    in the first or last range).  The database's JDBC driver must be on the
    cluster's class path.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})
