-- Customers and revenue by month since the first order, per month of that order.
WITH c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
a AS (
  SELECT customer_id, o.id, date_trunc('month', order_date)::DATE AS month,
         date_trunc('month', MIN(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
  FROM o WHERE customer_id IN (SELECT id FROM c)
),
g AS (
  SELECT cohort_month, COUNT(DISTINCT customer_id) AS cohort_size,
         unnest(range(date_diff('month', cohort_month, (SELECT MAX(month) FROM a)) + 1))::INTEGER AS months_since
  FROM a GROUP BY cohort_month
)
SELECT g.cohort_month, g.months_since, g.cohort_size, COUNT(DISTINCT a.customer_id) AS active_customers,
       COALESCE(SUM(i.quantity * COALESCE(i.unit_price, 0)), 0)::DECIMAL(38,2) AS revenue
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, a.month) = g.months_since
LEFT JOIN i ON i.order_id = a.id
GROUP BY 1, 2, 3
