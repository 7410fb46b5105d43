-- Revenue, cost of goods sold and gross profit per order month.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(i.quantity * p.cost_price) AS DECIMAL(38,2)) AS cogs,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) - SUM(i.quantity * p.cost_price) AS DECIMAL(38,2)) AS gross_profit
FROM i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id
GROUP BY 1
ORDER BY 1
