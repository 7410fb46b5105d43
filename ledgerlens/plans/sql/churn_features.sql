-- Churn training rows: eight numeric features and the label.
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
), ic AS (
  SELECT industry AS value, CAST(row_number() OVER (ORDER BY industry) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT industry FROM s WHERE industry IS NOT NULL)
), cc AS (
  SELECT city AS value, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT city FROM s WHERE city IS NOT NULL)
), cf AS (
  SELECT customer_id, CAST(COALESCE(credit_limit, 0) AS DOUBLE) AS credit_limit, total_orders,
         CAST(COALESCE(total_revenue, 0) AS DOUBLE) AS total_revenue,
         CAST(COALESCE(total_revenue, 0) AS DOUBLE) / greatest(total_orders, 1) AS avg_order_revenue,
         CAST(COALESCE(CAST(global_max_order_date AS DATE) - last_order_date, 9999) AS INTEGER) AS days_since_last_order,
         CAST(COALESCE(last_order_date - first_order_date, 0) AS INTEGER) AS customer_lifetime_days,
         COALESCE(ic.code, -1) AS industry_code, COALESCE(cc.code, -1) AS city_code,
         CAST(churn AS INTEGER) AS churn
  FROM l LEFT JOIN ic ON l.industry = ic.value LEFT JOIN cc ON l.city = cc.value
)
SELECT * FROM cf
