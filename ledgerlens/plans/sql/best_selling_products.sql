-- Units and revenue of every product sold, by code, name and category.
WITH i AS (
  SELECT DISTINCT * FROM sales_order_items
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT p.code, p.name, p.category,
       CAST(SUM(i.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS total_revenue
FROM i JOIN p ON i.product_id = p.id
GROUP BY p.code, p.name, p.category
ORDER BY total_revenue DESC, p.code, p.name, p.category
