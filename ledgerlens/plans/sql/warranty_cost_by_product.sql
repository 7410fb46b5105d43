-- Gross profit of each sold product against parts used in warranty visits.
WITH p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
r AS (SELECT * FROM service_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
u AS (SELECT * FROM service_parts QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
v AS (SELECT i.product_id, r.id, regexp_replace(lower(service_type), '^\s+|\s+$', '', 'g') = 'warranty' AS w
      FROM r JOIN i ON i.id = r.sold_item_id),
x AS (SELECT product_id, COUNT(*) AS visits, COUNT(*) FILTER (WHERE w) AS warranty_visits FROM v GROUP BY 1),
y AS (SELECT v.product_id, SUM(u.quantity * COALESCE(u.unit_price, 0)) AS parts
      FROM v JOIN u ON u.service_record_id = v.id WHERE w GROUP BY 1),
z AS (SELECT p.id, p.name, SUM(i.quantity * (COALESCE(i.unit_price, 0) - p.cost_price)) AS profit
      FROM i JOIN p ON p.id = i.product_id GROUP BY 1, 2)
SELECT z.id AS product_id, z.name AS product_name, profit::DECIMAL(38,2) AS gross_profit,
       COALESCE(visits, 0) AS visits, COALESCE(warranty_visits, 0) AS warranty_visits,
       COALESCE(parts, 0)::DECIMAL(38,2) AS warranty_parts,
       (profit - COALESCE(parts, 0))::DECIMAL(38,2) AS profit_after_warranty
FROM z LEFT JOIN x ON x.product_id = z.id LEFT JOIN y ON y.product_id = z.id
