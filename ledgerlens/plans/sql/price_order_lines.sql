-- Sales lines stamped with the product's current list price.
WITH p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT i.id, i.order_id, i.product_id, i.quantity, p.unit_price,
       CAST(i.quantity * p.unit_price AS DECIMAL(12,2)) AS total
FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN p ON i.product_id = p.id
