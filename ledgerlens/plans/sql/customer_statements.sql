-- Invoices and payments of each customer with the running balance.
WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
c AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
v AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
y AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
b AS (SELECT o.customer_id, v.* FROM v JOIN o ON o.id = v.order_id WHERE o.customer_id IN (SELECT id FROM c)),
e AS (
  SELECT customer_id, 'invoice' AS entry_type, id AS entry_id, issue_date AS entry_date, total_amount AS amount FROM b
  UNION ALL
  SELECT b.customer_id, 'payment', y.id, y.payment_date, -y.amount FROM y JOIN b ON b.id = y.invoice_id
)
SELECT customer_id, entry_type, entry_id, entry_date, amount::DECIMAL(38,2) AS amount,
       (SUM(amount) OVER (PARTITION BY customer_id ORDER BY entry_date, entry_type, entry_id
                          ROWS UNBOUNDED PRECEDING))::DECIMAL(38,2) AS balance
FROM e
