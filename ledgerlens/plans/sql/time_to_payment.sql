-- Share of invoices still unpaid after each number of days, open invoices counted in.
WITH v AS (SELECT * FROM invoices WHERE issue_date <= DATE '2025-01-01'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
y AS (SELECT * FROM payments WHERE payment_date <= DATE '2025-01-01'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
c AS (SELECT invoice_id, payment_date,
             SUM(amount) OVER (PARTITION BY invoice_id ORDER BY payment_date) AS so_far FROM y),
s AS (
  SELECT v.id, any_value(issue_date) AS issued,
         CASE WHEN any_value(total_amount) <= 0 THEN any_value(issue_date)
              ELSE MIN(payment_date) FILTER (so_far >= total_amount) END AS paid_on
  FROM v LEFT JOIN c ON c.invoice_id = v.id GROUP BY v.id
),
d AS (SELECT greatest(0, COALESCE(paid_on, DATE '2025-01-01') - issued) AS days, paid_on IS NOT NULL AS settled FROM s),
t AS (SELECT days, (SELECT COUNT(*) FROM d x WHERE x.days >= d.days) AS at_risk, COUNT(*) AS settled
      FROM d WHERE settled GROUP BY days)
SELECT days::INTEGER AS days, at_risk, settled,
       product(1 - settled / at_risk) OVER (ORDER BY days) AS unpaid_share
FROM t
