-- Signed stock per product group with LOW / WARNING / OK status.
WITH m AS (
  SELECT DISTINCT * FROM inventory_movements
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), g AS (
  SELECT p.code, p.name, p.category, p.min_stock, CAST(SUM(m.quantity) AS BIGINT) AS current_stock
  FROM m JOIN p ON m.product_id = p.id
  GROUP BY p.code, p.name, p.category, p.min_stock
)
SELECT code, name, category, min_stock, current_stock,
       CASE WHEN current_stock < min_stock THEN 'LOW'
            WHEN current_stock < 1.5 * min_stock THEN 'WARNING'
            ELSE 'OK' END AS stock_status
FROM g
ORDER BY current_stock, code, name, category, min_stock
