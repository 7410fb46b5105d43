-- Revenue mart over active products and customers.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, c.industry, p.category,
       p.name AS product_name,
       CAST(SUM(i.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(i.quantity * p.cost_price) AS DECIMAL(38,2)) AS total_cost,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) - SUM(i.quantity * p.cost_price) AS DECIMAL(38,2)) AS gross_profit
FROM i JOIN o ON i.order_id = o.id
JOIN p ON i.product_id = p.id AND p.is_active
JOIN c ON o.customer_id = c.id AND c.is_active
GROUP BY 1, 2, 3, 4
