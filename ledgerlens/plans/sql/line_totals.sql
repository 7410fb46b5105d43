-- Purchase lines with total = quantity x unit price.
SELECT id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(12,2)) AS total
FROM (SELECT DISTINCT * FROM purchase_order_items)
