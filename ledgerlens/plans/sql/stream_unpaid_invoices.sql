-- Invoices that were not fully paid by their due date.
WITH v AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
y AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
s AS (SELECT v.id AS invoice_id, v.due_date, v.total_amount, COALESCE(SUM(y.amount), 0)::DECIMAL(38,2) AS paid_in_time
      FROM v LEFT JOIN y ON y.invoice_id = v.id AND y.payment_date <= v.due_date
      WHERE v.due_date < DATE '2025-01-01' GROUP BY ALL)
SELECT *, (total_amount - paid_in_time)::DECIMAL(38,2) AS missing FROM s WHERE paid_in_time < total_amount
