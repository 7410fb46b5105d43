-- purchase_in movements of current purchase lines, dated on the order date.
WITH po AS (
  SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT pi.id AS line_id, 'purchase_in' AS movement_type, pi.product_id, pi.quantity,
       po.id AS reference_id, po.order_date AS movement_date
FROM (SELECT DISTINCT * FROM purchase_order_items) pi JOIN po ON pi.order_id = po.id
WHERE pi.product_id IS NOT NULL
