-- Invoices past due on 2025-01-01, not marked 'paid', with a positive balance.
WITH v AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
y AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
paid AS (SELECT invoice_id, SUM(amount) AS paid FROM y GROUP BY invoice_id),
owed AS (
  SELECT v.*, COALESCE(paid, 0) AS paid FROM v LEFT JOIN paid ON paid.invoice_id = v.id
  WHERE due_date < DATE '2025-01-01' AND status <> 'paid'
),
late AS (
  SELECT company_name, invoice_number, due_date, total_amount, SUM(paid)::DECIMAL(38,2) AS paid
  FROM owed JOIN o ON o.id = owed.order_id JOIN c ON c.id = o.customer_id
  GROUP BY ALL
)
SELECT *, (total_amount - paid)::DECIMAL(38,2) AS outstanding, (DATE '2025-01-01' - due_date)::INTEGER AS days_overdue
FROM late WHERE paid < total_amount
ORDER BY days_overdue DESC, company_name, invoice_number, total_amount
