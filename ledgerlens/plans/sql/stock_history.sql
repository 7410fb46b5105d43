-- Daily net change and end-of-day running stock per product.
WITH d AS (
  SELECT product_id, movement_date, SUM(quantity) AS day_change
  FROM (SELECT DISTINCT * FROM inventory_movements)
  GROUP BY product_id, movement_date
)
SELECT product_id, movement_date, CAST(day_change AS BIGINT) AS day_change,
       CAST(SUM(day_change) OVER (PARTITION BY product_id ORDER BY movement_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stock
FROM d
