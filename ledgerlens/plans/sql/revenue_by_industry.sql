-- Per industry: buying customers, revenue and mean line value.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT c.industry,
       CAST(COUNT(DISTINCT c.id) AS BIGINT) AS customer_count,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM i JOIN o ON i.order_id = o.id JOIN c ON o.customer_id = c.id
GROUP BY c.industry
ORDER BY total_revenue DESC, c.industry NULLS FIRST
