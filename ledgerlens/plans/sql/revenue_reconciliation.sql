-- Total revenue of each revenue report and its gap to the gross-profit report.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), e AS (
  SELECT * FROM employees
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), t AS (
  SELECT 'monthly_gross_profit' AS report_name,
         (SELECT SUM(i.quantity * COALESCE(i.unit_price, 0)) FROM i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id) AS total
  UNION ALL
  SELECT 'best_selling_products',
         (SELECT SUM(i.quantity * COALESCE(i.unit_price, 0)) FROM i JOIN p ON i.product_id = p.id)
  UNION ALL
  SELECT 'salesperson_performance',
         (SELECT SUM(i.quantity * COALESCE(i.unit_price, 0)) FROM i JOIN o ON i.order_id = o.id JOIN e ON o.employee_id = e.id)
  UNION ALL
  SELECT 'revenue_by_industry',
         (SELECT SUM(i.quantity * COALESCE(i.unit_price, 0)) FROM i JOIN o ON i.order_id = o.id JOIN c ON o.customer_id = c.id)
  UNION ALL
  SELECT 'mart_revenue',
         (SELECT SUM(i.quantity * COALESCE(i.unit_price, 0)) FROM i JOIN o ON i.order_id = o.id
            JOIN p ON i.product_id = p.id AND p.is_active JOIN c ON o.customer_id = c.id AND c.is_active)
)
SELECT report_name, CAST(COALESCE(total, 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST((SELECT total FROM t WHERE report_name = 'monthly_gross_profit') - COALESCE(total, 0) AS DECIMAL(38,2)) AS gap
FROM t
