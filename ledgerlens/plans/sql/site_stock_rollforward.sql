-- Stock value per warehouse and month: opening, received, issued and closing.
WITH w AS (SELECT * FROM warehouses QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
q AS (SELECT * FROM inventory_movements QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
v AS (
  SELECT w.id AS site, date_trunc('month', movement_date)::DATE AS month, quantity * cost_price AS value
  FROM q JOIN p ON p.id = q.product_id LEFT JOIN w ON w.id = q.warehouse_id
),
g AS (
  SELECT site, name, unnest(generate_series((SELECT MIN(month) FROM v), (SELECT MAX(month) FROM v),
                                            INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT id AS site, name FROM w UNION ALL (SELECT NULL, NULL FROM v WHERE site IS NULL LIMIT 1))
)
SELECT g.site AS warehouse_id, g.name AS warehouse_name, g.month,
       COALESCE(SUM(value) FILTER (WHERE v.month < g.month), 0)::DECIMAL(38,2) AS opening,
       COALESCE(SUM(value) FILTER (WHERE v.month = g.month AND value > 0), 0)::DECIMAL(38,2) AS received,
       COALESCE(-SUM(value) FILTER (WHERE v.month = g.month AND value < 0), 0)::DECIMAL(38,2) AS issued,
       COALESCE(SUM(value) FILTER (WHERE v.month <= g.month), 0)::DECIMAL(38,2) AS closing
FROM g LEFT JOIN v ON v.site IS NOT DISTINCT FROM g.site
GROUP BY g.site, g.name, g.month
