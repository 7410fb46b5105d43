-- Runs of days on which a product was out of stock, and what was ordered meanwhile.
WITH m AS (SELECT * FROM inventory_movements QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
d AS (SELECT DISTINCT product_id, movement_date AS day,
             SUM(quantity) OVER (PARTITION BY product_id ORDER BY movement_date) AS stock
      FROM m WHERE product_id IN (SELECT id FROM products)),
-- The start of a run is the first empty day after the last day with stock.
e AS (SELECT product_id, day,
             COALESCE((SELECT MAX(day) FROM d x WHERE x.product_id = d.product_id AND x.day < d.day AND x.stock > 0),
                      DATE '0001-01-01') AS last_filled,
             (SELECT MIN(day) FROM d x WHERE x.product_id = d.product_id AND x.day > d.day AND x.stock > 0) AS next_filled
      FROM d WHERE stock <= 0),
r AS (SELECT product_id, MIN(day) AS start_date, any_value(next_filled) - 1 AS end_date FROM e GROUP BY product_id, last_filled),
s AS (SELECT i.product_id, o.order_date, i.quantity, i.quantity * COALESCE(i.unit_price, 0) AS amount,
             COALESCE(lower(trim(o.status, E' \t\n\r\v\f')) = 'cancelled', FALSE) AS cancelled
      FROM i JOIN o ON o.id = i.order_id)
SELECT r.product_id, start_date, end_date, COALESCE(SUM(quantity), 0)::BIGINT AS ordered_quantity,
       COALESCE(SUM(amount), 0)::DECIMAL(38,2) AS ordered_amount,
       COALESCE(SUM(amount) FILTER (cancelled), 0)::DECIMAL(38,2) AS lost_amount
FROM r LEFT JOIN s ON s.product_id = r.product_id AND s.order_date >= start_date
  AND (end_date IS NULL OR s.order_date <= end_date)
GROUP BY r.product_id, start_date, end_date
