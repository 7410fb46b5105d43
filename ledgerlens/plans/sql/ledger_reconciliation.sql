-- Posted stock movements against the movements the order lines imply.
WITH so AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), po AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), si AS (
  SELECT DISTINCT * FROM sales_order_items
), pi AS (
  SELECT DISTINCT * FROM purchase_order_items
), expected AS (
  SELECT 'purchase_in' AS movement_type, pi.order_id AS reference_id, pi.product_id, SUM(pi.quantity) AS q
  FROM pi JOIN po ON pi.order_id = po.id WHERE pi.product_id IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'sale_out', si.order_id, si.product_id, SUM(-si.quantity)
  FROM si JOIN so ON si.order_id = so.id WHERE si.product_id IS NOT NULL GROUP BY 1, 2, 3
), posted AS (
  SELECT movement_type, reference_id, product_id, SUM(quantity) AS q
  FROM (SELECT DISTINCT * FROM inventory_movements)
  WHERE movement_type IN ('sale_out', 'purchase_in') AND reference_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT COALESCE(e.movement_type, p.movement_type) AS movement_type,
       COALESCE(e.reference_id, p.reference_id) AS reference_id,
       COALESCE(e.product_id, p.product_id) AS product_id,
       CAST(COALESCE(e.q, 0) AS BIGINT) AS expected_quantity,
       CAST(COALESCE(p.q, 0) AS BIGINT) AS posted_quantity,
       CAST(COALESCE(p.q, 0) - COALESCE(e.q, 0) AS BIGINT) AS difference
FROM expected e FULL OUTER JOIN posted p
  ON e.movement_type = p.movement_type AND e.reference_id = p.reference_id
 AND e.product_id IS NOT DISTINCT FROM p.product_id
WHERE COALESCE(p.q, 0) <> COALESCE(e.q, 0)
