-- Invoices whose status disagrees with their payments.
WITH inv AS (
  SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), pay AS (
  SELECT invoice_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY invoice_id
), x AS (
  SELECT inv.id AS invoice_id, inv.invoice_number, inv.status, inv.total_amount,
         CAST(COALESCE(pay.paid, 0) AS DECIMAL(38,2)) AS paid
  FROM inv LEFT JOIN pay ON pay.invoice_id = inv.id
), y AS (
  SELECT *, CASE
      WHEN paid > total_amount THEN 'overpaid'
      WHEN status = 'paid' AND paid < total_amount THEN 'paid_short'
      WHEN status = 'unpaid' AND paid > 0 THEN 'unpaid_with_payments'
      WHEN status = 'partial' AND paid = total_amount THEN 'partial_settled'
      WHEN status IS NULL OR status NOT IN ('paid', 'partial', 'unpaid') THEN 'unknown_status'
    END AS issue
  FROM x
)
SELECT * FROM y WHERE issue IS NOT NULL
