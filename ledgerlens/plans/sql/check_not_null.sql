-- NULL count of every required column of the stored tables.
SELECT 'employees' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'full_name' AS column_name, CAST(COUNT(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS failures FROM employees
UNION ALL
SELECT 'customers' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'company_name' AS column_name, CAST(COUNT(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'industry' AS column_name, CAST(COUNT(*) FILTER (WHERE industry IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL
SELECT 'products' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'products' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE code IS NULL) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, CAST(COUNT(*) FILTER (WHERE cost_price IS NULL) AS BIGINT) AS failures FROM products
UNION ALL
SELECT 'suppliers' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS failures FROM suppliers
UNION ALL
SELECT 'sales_orders' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS failures FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM sales_orders
UNION ALL
SELECT 'sales_order_items' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM sales_order_items
UNION ALL
SELECT 'sales_order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM sales_order_items
UNION ALL
SELECT 'sales_order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM sales_order_items
UNION ALL
SELECT 'sales_order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM sales_order_items
UNION ALL
SELECT 'sales_order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM sales_order_items
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_number' AS column_name, CAST(COUNT(*) FILTER (WHERE invoice_number IS NULL) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'issue_date' AS column_name, CAST(COUNT(*) FILTER (WHERE issue_date IS NULL) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'due_date' AS column_name, CAST(COUNT(*) FILTER (WHERE due_date IS NULL) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'total_amount' AS column_name, CAST(COUNT(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM invoices
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'invoice_id' AS column_name, CAST(COUNT(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_date' AS column_name, CAST(COUNT(*) FILTER (WHERE payment_date IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL
SELECT 'purchase_orders' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS failures FROM purchase_orders
UNION ALL
SELECT 'purchase_order_items' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM purchase_order_items
UNION ALL
SELECT 'purchase_order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM purchase_order_items
UNION ALL
SELECT 'purchase_order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM purchase_order_items
UNION ALL
SELECT 'inventory_movements' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_type' AS column_name, CAST(COUNT(*) FILTER (WHERE movement_type IS NULL) AS BIGINT) AS failures FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_date' AS column_name, CAST(COUNT(*) FILTER (WHERE movement_date IS NULL) AS BIGINT) AS failures FROM inventory_movements
UNION ALL
SELECT 'operational_costs' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM operational_costs
UNION ALL
SELECT 'operational_costs' AS table_name, 'cost_date' AS column_name, CAST(COUNT(*) FILTER (WHERE cost_date IS NULL) AS BIGINT) AS failures FROM operational_costs
UNION ALL
SELECT 'operational_costs' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS failures FROM operational_costs
UNION ALL
SELECT 'operational_costs' AS table_name, 'amount' AS column_name, CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS failures FROM operational_costs
