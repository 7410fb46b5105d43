-- Stock and status of active products with movements.
WITH m AS (
  SELECT DISTINCT * FROM inventory_movements
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), s AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS current_stock FROM m GROUP BY product_id
)
SELECT p.id AS product_id, p.code AS product_code, p.name AS product_name, p.category, p.min_stock,
       s.current_stock,
       CASE WHEN s.current_stock < p.min_stock THEN 'LOW'
            WHEN s.current_stock < 1.5 * p.min_stock THEN 'WARNING'
            ELSE 'OK' END AS stock_status
FROM s JOIN p ON s.product_id = p.id
WHERE p.is_active
