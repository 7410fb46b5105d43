-- Strings longer than their declared length, per bounded column.
SELECT 'customers' AS table_name, 'company_name' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(company_name) > 255) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'contact_name' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(contact_name) > 255) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'contact_email' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(contact_email) > 255) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(name) > 255) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'suppliers' AS table_name, 'name' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(name) > 255) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'contact_name' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(contact_name) > 255) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'contact_email' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(contact_email) > 255) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'employees' AS table_name, 'full_name' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(full_name) > 255) AS BIGINT) AS failures FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'email' AS column_name, 255 AS max_length, CAST(COUNT(*) FILTER (WHERE length(email) > 255) AS BIGINT) AS failures FROM employees
UNION ALL
SELECT 'customers' AS table_name, 'industry' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(industry) > 100) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'products' AS table_name, 'code' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(code) > 100) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(category) > 100) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'suppliers' AS table_name, 'country' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(country) > 100) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'city' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'employees' AS table_name, 'role' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(role) > 100) AS BIGINT) AS failures FROM employees
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(invoice_number) > 100) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'operational_costs' AS table_name, 'category' AS column_name, 100 AS max_length, CAST(COUNT(*) FILTER (WHERE length(category) > 100) AS BIGINT) AS failures FROM operational_costs
UNION ALL
SELECT 'customers' AS table_name, 'contact_phone' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(contact_phone) > 50) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'products' AS table_name, 'unit' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(unit) > 50) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'suppliers' AS table_name, 'contact_phone' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(contact_phone) > 50) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'employees' AS table_name, 'phone' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(phone) > 50) AS BIGINT) AS failures FROM employees
UNION ALL
SELECT 'sales_orders' AS table_name, 'status' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS failures FROM sales_orders
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(method) > 50) AS BIGINT) AS failures FROM payments
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_type' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(movement_type) > 50) AS BIGINT) AS failures FROM inventory_movements
UNION ALL
SELECT 'purchase_orders' AS table_name, 'status' AS column_name, 50 AS max_length, CAST(COUNT(*) FILTER (WHERE length(status) > 50) AS BIGINT) AS failures FROM purchase_orders
