"""SQL over the registered tables gives what the DataFrame jobs give."""

from __future__ import annotations

from ledgerlens.plans import reports
from ledgerlens.sources.extract import register_tables, sql_extract
from ledgerlens.sources.schemas import SITE_TABLES, TABLES
from tests.oracle import assert_same_rows

GROSS_PROFIT_SQL = """
SELECT trunc(o.order_date, 'MM') AS month,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(i.quantity * p.cost_price) AS DECIMAL(38,2)) AS cogs,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) - SUM(i.quantity * p.cost_price)
            AS DECIMAL(38,2)) AS gross_profit
FROM sales_order_items i
JOIN sales_orders o ON i.order_id = o.id
JOIN products p ON i.product_id = p.id
GROUP BY 1 ORDER BY 1
"""


def test_registered_views_answer_sql(spark, sf001):
    names = register_tables(spark, sf001)
    assert set(names) == set(TABLES | SITE_TABLES)
    assert spark.table("sales_orders").count() == \
        spark.table("sales_orders").select("id").distinct().count()
    got = sql_extract(spark, GROSS_PROFIT_SQL).collect()
    want = reports.monthly_gross_profit_job(spark, sf001).collect()
    assert_same_rows(got, want, ordered=True)
