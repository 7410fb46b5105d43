-- Category dictionary of the monthly demand rows.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), dm AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.product_id,
         p.name AS product_name, p.category, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity
  FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id
  GROUP BY 1, 2, 3, 4
)
SELECT category AS value, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT category FROM dm WHERE category IS NOT NULL)
UNION ALL
SELECT NULL, -1 FROM dm WHERE category IS NULL GROUP BY 1
