-- Per supplier name: delivered purchase orders, mean and max delay in days.
WITH po AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), s AS (
  SELECT * FROM suppliers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT s.name,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       AVG(po.actual_delivery - po.expected_delivery)::DOUBLE AS avg_delay_days,
       CAST(MAX(po.actual_delivery - po.expected_delivery) AS INTEGER) AS max_delay_days
FROM po JOIN s ON po.supplier_id = s.id
WHERE po.actual_delivery IS NOT NULL
GROUP BY s.name
ORDER BY avg_delay_days DESC NULLS FIRST, s.name
