-- Sales lines with their order's header fields.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
)
SELECT i.id AS item_id, i.order_id, o.order_date, o.customer_id, o.employee_id, i.product_id,
       i.quantity, i.unit_price, CAST(i.quantity * i.unit_price AS DECIMAL(12,2)) AS total, o.status
FROM i JOIN o ON i.order_id = o.id
