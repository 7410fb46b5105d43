-- Good service visits with their equipment, customer and good parts.
WITH r AS (SELECT * FROM service_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
u AS (SELECT * FROM service_parts QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
e AS (SELECT * FROM employees QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
g AS (
  SELECT * FROM r WHERE (sold_item_id IS NULL OR sold_item_id IN (SELECT id FROM i))
    AND (technician_id IS NULL OR technician_id IN (SELECT id FROM e)) AND COALESCE(length(service_type), 0) <= 100
),
k AS (
  SELECT service_record_id, SUM(quantity) AS n, SUM(quantity * COALESCE(unit_price, 0)) AS amount FROM u
  WHERE service_record_id IN (SELECT id FROM g) AND (product_id IS NULL OR product_id IN (SELECT id FROM p))
  GROUP BY 1
)
SELECT g.id AS visit_id, service_date, service_type, technician_id, sold_item_id, i.product_id, i.order_id,
       o.customer_id, (service_date - order_date)::INTEGER AS days_since_sale,
       COALESCE(k.n, 0)::BIGINT AS parts_quantity, COALESCE(amount, 0)::DECIMAL(38,2) AS parts_amount
FROM g LEFT JOIN i ON i.id = g.sold_item_id LEFT JOIN o ON o.id = i.order_id LEFT JOIN k ON k.service_record_id = g.id
