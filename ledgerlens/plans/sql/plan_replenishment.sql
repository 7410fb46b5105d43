-- Quantity to buy of each active product with its last supplier and price.
WITH p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
q AS (SELECT * FROM inventory_movements QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
pi AS (SELECT * FROM purchase_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
d AS (
  SELECT product_id, SUM(quantity) AS n FROM i JOIN o ON o.id = i.order_id
  GROUP BY product_id, date_trunc('month', order_date)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date_trunc('month', order_date) DESC) <= 3
),
l AS (
  SELECT product_id, supplier_id, unit_price FROM pi JOIN po ON po.id = pi.order_id
  WHERE unit_price IS NOT NULL AND supplier_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, po.id DESC, pi.id DESC) = 1
),
n AS (
  SELECT id, COALESCE((SELECT SUM(quantity) FROM q WHERE product_id = p.id), 0)::BIGINT AS stock,
         COALESCE((SELECT AVG(n) FROM d WHERE product_id = p.id), 0)::DOUBLE AS expected_demand, min_stock
  FROM p WHERE is_active
),
r AS (SELECT *, ceil(expected_demand + 1.5 * COALESCE(min_stock, 0) - stock)::BIGINT AS order_quantity FROM n)
SELECT r.id AS product_id, stock, expected_demand, order_quantity, supplier_id, unit_price AS last_price,
       (order_quantity * unit_price)::DECIMAL(38,2) AS amount
FROM r LEFT JOIN l ON l.product_id = r.id WHERE order_quantity > 0
