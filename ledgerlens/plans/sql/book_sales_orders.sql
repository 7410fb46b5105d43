-- Invoices of current orders computed from lines priced at list price.
WITH o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), priced AS (
  SELECT i.order_id, CAST(i.quantity * p.unit_price AS DECIMAL(12,2)) AS total
  FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN p ON i.product_id = p.id
), x AS (
  SELECT o.id AS order_id, o.order_date, SUM(priced.total) AS amt
  FROM o JOIN priced ON priced.order_id = o.id GROUP BY o.id, o.order_date
)
SELECT 'INV-' || CAST(999 + row_number() OVER (ORDER BY order_id) AS VARCHAR) AS invoice_number,
       order_id, order_date AS issue_date, CAST(order_date + INTERVAL 30 DAY AS DATE) AS due_date,
       CAST(amt AS DECIMAL(12,2)) AS total_amount, 'unpaid' AS status
FROM x
