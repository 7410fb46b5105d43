-- Declared not_null and unique tests on source tables and staging models.
WITH cur_c AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), cur_p AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), cur_o AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), stg_customers AS (
  SELECT id AS customer_id FROM cur_c WHERE is_active
), stg_products AS (
  SELECT id AS product_id FROM cur_p WHERE is_active
), stg_sales AS (
  SELECT i.id AS item_id, i.order_id, i.product_id, o.customer_id
  FROM (SELECT DISTINCT * FROM sales_order_items) i JOIN cur_o o ON i.order_id = o.id
), tests AS (
  SELECT 'customers' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM customers
  UNION ALL
  SELECT 'products' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM products
  UNION ALL
  SELECT 'sales_orders' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM sales_orders
  UNION ALL
  SELECT 'sales_order_items' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM sales_order_items
  UNION ALL
  SELECT 'invoices' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM invoices
  UNION ALL
  SELECT 'payments' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM payments
  UNION ALL
  SELECT 'inventory_movements' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM inventory_movements
  UNION ALL
  SELECT 'employees' AS table_name, 'id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM employees
  UNION ALL
  SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM sales_orders
  UNION ALL
  SELECT 'sales_order_items' AS table_name, 'order_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM sales_order_items
  UNION ALL
  SELECT 'sales_order_items' AS table_name, 'product_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM sales_order_items
  UNION ALL
  SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE invoice_number IS NULL) AS BIGINT) AS failures FROM invoices
  UNION ALL
  SELECT 'payments' AS table_name, 'invoice_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS failures FROM payments
  UNION ALL
  SELECT 'inventory_movements' AS table_name, 'product_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM inventory_movements
  UNION ALL
  SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM stg_customers
  UNION ALL
  SELECT 'stg_products' AS table_name, 'product_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM stg_products
  UNION ALL
  SELECT 'stg_sales' AS table_name, 'item_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS failures FROM stg_sales
  UNION ALL
  SELECT 'stg_sales' AS table_name, 'order_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM stg_sales
  UNION ALL
  SELECT 'stg_sales' AS table_name, 'product_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM stg_sales
  UNION ALL
  SELECT 'stg_sales' AS table_name, 'customer_id' AS column_name, 'not_null' AS test, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM stg_sales
  UNION ALL
  SELECT 'customers', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'products', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'sales_orders', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM sales_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'sales_order_items', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM sales_order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'invoices', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'payments', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'inventory_movements', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM inventory_movements WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'employees', 'id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT id FROM employees WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'invoices', 'invoice_number', 'unique', CAST((SELECT COUNT(*) FROM (SELECT invoice_number FROM invoices WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'stg_customers', 'customer_id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'stg_products', 'product_id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)) AS BIGINT)
  UNION ALL
  SELECT 'stg_sales', 'item_id', 'unique', CAST((SELECT COUNT(*) FROM (SELECT item_id FROM stg_sales WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1)) AS BIGINT)
)
SELECT table_name, column_name, test, failures, failures = 0 AS passed FROM tests
