-- Churn label per customer from the newest order in the data.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), c AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), s AS (
  SELECT c.id AS customer_id, c.industry, c.city, c.credit_limit,
         CAST(COUNT(DISTINCT o.id) AS BIGINT) AS total_orders,
         CAST(SUM(i.quantity * COALESCE(i.unit_price, 0)) AS DECIMAL(38,2)) AS total_revenue,
         MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date
  FROM c LEFT JOIN o ON o.customer_id = c.id LEFT JOIN i ON i.order_id = o.id
  GROUP BY c.id, c.industry, c.city, c.credit_limit
), l AS (
  SELECT *, (SELECT MAX(last_order_date) FROM s) AS global_max_order_date,
         CASE WHEN last_order_date IS NULL
                OR last_order_date < (SELECT MAX(last_order_date) FROM s) - INTERVAL 6 MONTH
              THEN 1 ELSE 0 END AS churn
  FROM s
)
SELECT customer_id, last_order_date, CAST(global_max_order_date AS DATE) AS global_max_order_date,
       CAST(churn AS INTEGER) AS churn FROM l
