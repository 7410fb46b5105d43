-- Cash that open invoices are expected to bring in during each of the next twelve weeks.
WITH v AS (SELECT * FROM invoices WHERE issue_date <= DATE '2025-01-01'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
y AS (SELECT * FROM payments WHERE payment_date <= DATE '2025-01-01'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
c AS (SELECT invoice_id, payment_date,
             SUM(amount) OVER (PARTITION BY invoice_id ORDER BY payment_date) AS so_far FROM y),
s AS (
  SELECT v.id, any_value(issue_date) AS issued, any_value(total_amount) AS total,
         CASE WHEN any_value(total_amount) <= 0 THEN any_value(issue_date)
              ELSE MIN(payment_date) FILTER (so_far >= total_amount) END AS paid_on
  FROM v LEFT JOIN c ON c.invoice_id = v.id GROUP BY v.id
),
d AS (SELECT id, total, greatest(0, COALESCE(paid_on, DATE '2025-01-01') - issued) AS days,
             paid_on IS NOT NULL AS settled FROM s),
t AS (SELECT days, (SELECT COUNT(*) FROM d x WHERE x.days >= d.days) AS at_risk, COUNT(*) AS settled
      FROM d WHERE settled GROUP BY days),
k AS (SELECT days, product(1 - settled / at_risk) OVER (ORDER BY days) AS share FROM t UNION ALL SELECT -1, 1),
o AS (SELECT days AS age, total - COALESCE((SELECT SUM(amount) FROM y WHERE invoice_id = d.id), 0) AS open_amount
      FROM d WHERE NOT settled),
a AS (SELECT age, SUM(open_amount)::DOUBLE AS amount FROM o GROUP BY age),
w AS (SELECT unnest(range(1, 13)) AS week),
n AS (SELECT week, age, amount, age + 7 * week - 7 AS start_day, age + 7 * week AS end_day FROM a, w),
e AS (
  SELECT n.week, n.amount * (f.share - g.share) / h.share AS expected
  FROM n ASOF JOIN k f ON n.start_day >= f.days ASOF JOIN k g ON n.end_day >= g.days ASOF JOIN k h ON n.age >= h.days
)
SELECT w.week::INTEGER AS week, DATE '2025-01-01' + (7 * w.week - 6)::INTEGER AS first_day,
       COALESCE(SUM(expected), 0) AS expected
FROM w LEFT JOIN e ON e.week = w.week GROUP BY w.week
