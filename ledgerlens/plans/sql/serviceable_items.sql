-- The forty lowest sales line ids of machine products.
WITH p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT i.id FROM (SELECT DISTINCT * FROM sales_order_items) i
WHERE i.product_id IN (SELECT id FROM p WHERE category = 'machine')
ORDER BY i.id LIMIT 40
