-- Stock per product and warehouse valued at the current cost price.
WITH m AS (
  SELECT DISTINCT * FROM inventory_movements
), p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), s AS (
  SELECT product_id, warehouse_id, SUM(quantity) AS stock FROM m GROUP BY product_id, warehouse_id
)
SELECT s.product_id, p.code, s.warehouse_id, CAST(s.stock AS BIGINT) AS stock,
       CAST(s.stock * COALESCE(p.cost_price, 0) AS DECIMAL(38,2)) AS stock_value
FROM s JOIN p ON s.product_id = p.id
