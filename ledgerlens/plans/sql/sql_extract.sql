-- Units sold per product and order month.
WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1)
SELECT date_trunc('month', o.order_date)::DATE AS month, p.id AS product_id, p.name AS product_name,
       p.category, SUM(i.quantity)::BIGINT AS total_quantity
FROM i JOIN o ON o.id = i.order_id JOIN p ON p.id = i.product_id
GROUP BY ALL ORDER BY month, product_id
