-- Per salesperson name: distinct orders, revenue and mean line value.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), e AS (
  SELECT * FROM employees
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT e.full_name,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM i JOIN o ON i.order_id = o.id JOIN e ON o.employee_id = e.id
GROUP BY e.full_name
ORDER BY total_revenue DESC, e.full_name
