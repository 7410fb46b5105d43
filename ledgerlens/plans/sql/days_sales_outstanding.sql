-- Receivables at each month's end against the month's invoiced sales, in days.
WITH v AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
y AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
m AS (
  SELECT unnest(generate_series(date_trunc('month', MIN(issue_date)), date_trunc('month', MAX(issue_date)),
                                INTERVAL 1 MONTH))::DATE AS month FROM v
),
t AS (
  SELECT month, last_day(month) AS day,
         (SELECT COALESCE(SUM(total_amount), 0) FROM v WHERE date_trunc('month', issue_date) = month) AS invoiced,
         (SELECT COALESCE(SUM(total_amount), 0) FROM v WHERE issue_date <= last_day(month)) AS billed,
         (SELECT COALESCE(SUM(amount), 0) FROM y JOIN v ON v.id = y.invoice_id
          WHERE greatest(payment_date, issue_date) <= last_day(month)) AS paid
  FROM m
)
SELECT month, invoiced::DECIMAL(38,2) AS invoiced, (billed - paid)::DECIMAL(38,2) AS receivable,
       (billed - paid)::DOUBLE / NULLIF(invoiced, 0)::DOUBLE * day(day) AS dso
FROM t
