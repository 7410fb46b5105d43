-- Monthly demand with month number, year and quarter.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), dm AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, i.product_id,
         p.name AS product_name, p.category, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity
  FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id
  GROUP BY 1, 2, 3, 4
)
SELECT month, product_id, total_quantity, CAST(month(month) AS INTEGER) AS month_num,
       CAST(year(month) AS INTEGER) AS year, CAST(quarter(month) AS INTEGER) AS quarter
FROM dm
