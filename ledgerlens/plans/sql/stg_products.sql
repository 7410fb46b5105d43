-- Active products with margin = list price - cost price.
WITH p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT id AS product_id, code AS product_code, name AS product_name, category, unit_price,
       cost_price, CAST(unit_price - cost_price AS DECIMAL(13,2)) AS margin, min_stock, is_active
FROM p WHERE is_active
