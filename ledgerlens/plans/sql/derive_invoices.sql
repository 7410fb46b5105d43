-- One invoice per current sales order with lines, 30-day terms, numbered from INV-1000.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), l AS (
  SELECT order_id, SUM(quantity * COALESCE(unit_price, 0)) AS amt
  FROM (SELECT DISTINCT * FROM sales_order_items) GROUP BY order_id
), x AS (
  SELECT o.id AS order_id, o.order_date, l.amt FROM o JOIN l ON l.order_id = o.id
)
SELECT 'INV-' || CAST(999 + row_number() OVER (ORDER BY order_id) AS VARCHAR) AS invoice_number,
       order_id, order_date AS issue_date, CAST(order_date + INTERVAL 30 DAY AS DATE) AS due_date,
       CAST(amt AS DECIMAL(12,2)) AS total_amount, 'unpaid' AS status
FROM x
