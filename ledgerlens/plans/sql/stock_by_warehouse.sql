-- Signed stock per product and warehouse.
SELECT product_id, warehouse_id, CAST(SUM(quantity) AS BIGINT) AS stock,
       CAST(COUNT(*) AS BIGINT) AS movements
FROM (SELECT DISTINCT * FROM inventory_movements)
GROUP BY product_id, warehouse_id
