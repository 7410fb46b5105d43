-- The ten (company name, industry) pairs with the most revenue.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT c.company_name, c.industry,
       CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS total_revenue
FROM i JOIN o ON i.order_id = o.id JOIN c ON o.customer_id = c.id
GROUP BY c.company_name, c.industry
ORDER BY total_revenue DESC, c.company_name ASC, c.industry ASC NULLS FIRST
LIMIT 10
