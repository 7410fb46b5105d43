-- One current row per sales order id: the latest load wins.
SELECT * FROM sales_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
