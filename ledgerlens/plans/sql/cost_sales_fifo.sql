-- Cost of sold units by the overlap of sold and purchased positions in each product's queue.
WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
pi AS (SELECT * FROM purchase_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
b AS (
  SELECT product_id, unit_price, pi.quantity::BIGINT AS n, SUM(pi.quantity) OVER
         (PARTITION BY product_id ORDER BY order_date, pi.id ROWS UNBOUNDED PRECEDING) AS hi
  FROM pi JOIN po ON po.id = pi.order_id WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND pi.quantity > 0
),
s AS (
  SELECT i.id, product_id, unit_price, i.quantity, SUM(i.quantity) OVER
         (PARTITION BY product_id ORDER BY order_date, i.id ROWS UNBOUNDED PRECEDING) AS hi
  FROM i JOIN o ON o.id = i.order_id WHERE product_id IS NOT NULL AND i.quantity > 0
),
m AS (
  SELECT s.id, least(s.hi, b.hi) - greatest(s.hi - s.quantity, b.hi - b.n) AS units, b.unit_price
  FROM s JOIN b ON b.product_id = s.product_id AND b.hi > s.hi - s.quantity AND b.hi - b.n < s.hi
),
k AS (SELECT id, SUM(units) AS units, SUM(units * unit_price) AS cost FROM m GROUP BY 1)
SELECT s.id AS line_id, product_id, quantity, COALESCE(units, 0)::BIGINT AS costed_quantity,
       COALESCE(cost, 0)::DECIMAL(38,2) AS cost, (quantity * COALESCE(unit_price, 0))::DECIMAL(38,2) AS revenue
FROM s LEFT JOIN k USING (id)
