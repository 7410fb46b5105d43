-- Stored invoice amounts against the current value of their orders' lines.
WITH inv AS (
  SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), l AS (
  SELECT order_id, SUM(quantity * COALESCE(unit_price, 0)) AS amt
  FROM (SELECT DISTINCT * FROM sales_order_items) GROUP BY order_id
)
SELECT inv.id AS invoice_id, inv.order_id, inv.total_amount,
       CAST(COALESCE(l.amt, 0) AS DECIMAL(38,2)) AS lines_amount,
       CAST(inv.total_amount - COALESCE(l.amt, 0) AS DECIMAL(38,2)) AS difference
FROM inv LEFT JOIN l ON l.order_id = inv.order_id
WHERE inv.order_id IS NOT NULL
