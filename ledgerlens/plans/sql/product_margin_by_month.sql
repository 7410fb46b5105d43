-- Units, revenue, cost and margin per order month and product.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), g AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.product_id, p.code,
         SUM(i.quantity) AS q, SUM(i.quantity * COALESCE(i.unit_price, 0)) AS revenue,
         SUM(i.quantity * p.cost_price) AS cost
  FROM i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id
  GROUP BY 1, 2, 3
)
SELECT month, product_id, code, CAST(q AS BIGINT) AS total_quantity,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(38,2)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_ratio
FROM g
ORDER BY month, product_id
