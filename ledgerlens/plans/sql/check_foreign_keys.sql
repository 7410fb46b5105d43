-- Foreign key values with no parent row.
SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM sales_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'sales_orders' AS table_name, 'employee_id' AS column_name, CAST(employee_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM sales_orders WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'sales_order_items' AS table_name, 'order_id' AS column_name, CAST(order_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM sales_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sales_orders WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'sales_order_items' AS table_name, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM sales_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'invoices' AS table_name, 'order_id' AS column_name, CAST(order_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM invoices WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sales_orders WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'payments' AS table_name, 'invoice_id' AS column_name, CAST(invoice_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM payments WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL) GROUP BY invoice_id
UNION ALL
SELECT 'inventory_movements' AS table_name, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM inventory_movements WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'purchase_orders' AS table_name, 'supplier_id' AS column_name, CAST(supplier_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM purchase_orders WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM suppliers WHERE id IS NOT NULL) GROUP BY supplier_id
UNION ALL
SELECT 'purchase_order_items' AS table_name, 'order_id' AS column_name, CAST(order_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM purchase_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM purchase_orders WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'purchase_order_items' AS table_name, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM purchase_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'operational_costs' AS table_name, 'employee_id' AS column_name, CAST(employee_id AS BIGINT) AS missing_key, CAST(COUNT(*) AS BIGINT) AS n_records FROM operational_costs WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL) GROUP BY employee_id
