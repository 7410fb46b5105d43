-- Key values held by more than one stored row.
SELECT 'employees' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM employees WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'suppliers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM suppliers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM sales_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_order_items' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM sales_order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'purchase_orders' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM purchase_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'purchase_order_items' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM purchase_order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inventory_movements' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM inventory_movements WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'operational_costs' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM operational_costs WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'code' AS column_name, CAST(code AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM products WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, CAST(invoice_number AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM invoices WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING COUNT(*) > 1
