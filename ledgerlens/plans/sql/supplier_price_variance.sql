-- Billed purchases against current cost prices, per product and supplier.
WITH o AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM purchase_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
s AS (SELECT * FROM suppliers QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
l AS (
  SELECT p.id AS product_id, o.supplier_id, i.quantity, i.unit_price, p.cost_price
  FROM i JOIN p ON p.id = i.product_id LEFT JOIN o ON o.id = i.order_id
  WHERE i.unit_price IS NOT NULL
)
SELECT l.product_id, l.supplier_id, any_value(s.name) AS supplier_name, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE unit_price > cost_price) AS n_above, SUM(quantity)::BIGINT AS quantity,
       SUM(quantity * unit_price)::DECIMAL(38,2) AS billed, SUM(quantity * cost_price)::DECIMAL(38,2) AS at_cost,
       SUM(quantity * (unit_price - cost_price))::DECIMAL(38,2) AS variance
FROM l LEFT JOIN s ON s.id = l.supplier_id
GROUP BY l.product_id, l.supplier_id
