-- Invoiced, paid and open balance per customer against the credit limit.
WITH inv AS (
  SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), pay AS (
  SELECT invoice_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY invoice_id
), per_customer AS (
  SELECT o.customer_id, SUM(inv.total_amount) AS invoiced, COALESCE(SUM(pay.paid), 0) AS paid
  FROM inv JOIN o ON inv.order_id = o.id LEFT JOIN pay ON pay.invoice_id = inv.id
  GROUP BY o.customer_id
)
SELECT c.id AS customer_id, c.company_name, c.credit_limit,
       CAST(pc.invoiced AS DECIMAL(38,2)) AS invoiced,
       CAST(pc.paid AS DECIMAL(38,2)) AS paid,
       CAST(pc.invoiced - pc.paid AS DECIMAL(38,2)) AS balance,
       COALESCE(pc.invoiced - pc.paid > c.credit_limit, false) AS over_limit
FROM per_customer pc JOIN c ON pc.customer_id = c.id
