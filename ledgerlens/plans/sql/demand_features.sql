-- Demand training rows with a full three-row history.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), dm AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.product_id,
         p.name AS product_name, p.category, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity
  FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id
  GROUP BY 1, 2, 3, 4
), codes AS (
  SELECT category AS value, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT category FROM dm WHERE category IS NOT NULL)
), f AS (
  SELECT month, product_id, total_quantity, CAST(month(month) AS INTEGER) AS month_num,
         CAST(year(month) AS INTEGER) AS year, CAST(quarter(month) AS INTEGER) AS quarter,
         lag(total_quantity, 1) OVER w AS lag_1, lag(total_quantity, 2) OVER w AS lag_2,
         lag(total_quantity, 3) OVER w AS lag_3,
         CASE WHEN count(total_quantity) OVER w3 = 3 THEN avg(total_quantity) OVER w3 END AS rolling_mean_3,
         COALESCE(codes.code, -1) AS category_code
  FROM dm LEFT JOIN codes ON dm.category = codes.value
  WINDOW w AS (PARTITION BY product_id ORDER BY month),
         w3 AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), features AS (
  SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND rolling_mean_3 IS NOT NULL
)
SELECT * FROM features
