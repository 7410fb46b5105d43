-- Pairs of products in at least two common orders, with their lift.
WITH i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
h AS (SELECT DISTINCT order_id, product_id FROM i WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL),
k AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
b AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
      FROM h x JOIN h y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT b.a AS product_a, b.b AS product_b, b.n AS orders_both, ka.n AS orders_a, kb.n AS orders_b,
       b.n::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM h) / (ka.n::DOUBLE * kb.n) AS lift
FROM b JOIN k ka ON ka.product_id = b.a JOIN k kb ON kb.product_id = b.b
