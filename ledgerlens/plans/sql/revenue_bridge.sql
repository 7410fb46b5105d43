-- Change in revenue from 2023 to 2024 per product: volume, price and range effects.
WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
s AS (SELECT i.product_id, year(o.order_date) AS y, i.quantity AS q, i.quantity * i.unit_price AS r
      FROM i JOIN o ON o.id = i.order_id
      WHERE i.unit_price IS NOT NULL AND year(o.order_date) IN (2023, 2024) AND i.product_id IN (SELECT id FROM products)),
t AS (SELECT product_id, COALESCE(SUM(q) FILTER (y = 2023), 0) AS u, COALESCE(SUM(q) FILTER (y = 2024), 0) AS v,
             COALESCE(SUM(r) FILTER (y = 2023), 0)::DECIMAL(38,2) AS revenue_before,
             COALESCE(SUM(r) FILTER (y = 2024), 0)::DECIMAL(38,2) AS revenue_after
      FROM s GROUP BY product_id),
e AS (SELECT *, u > 0 AND v > 0 AS sold_in_both, (v - u) * (revenue_before * 100)::HUGEINT AS x FROM t),
f AS (SELECT *, CASE WHEN sold_in_both THEN (sign(x) * ((2 * abs(x) + u) // (2 * u)))::DECIMAL(34,0) * 0.01 ELSE 0 END AS volume FROM e)
SELECT product_id, revenue_before, revenue_after, volume::DECIMAL(38,2) AS volume_effect,
       (CASE WHEN sold_in_both THEN revenue_after - revenue_before - volume ELSE 0 END)::DECIMAL(38,2) AS price_effect,
       (CASE WHEN sold_in_both THEN 0 ELSE revenue_after - revenue_before END)::DECIMAL(38,2) AS range_effect
FROM f
