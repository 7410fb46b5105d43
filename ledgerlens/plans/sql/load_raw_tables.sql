-- First load of the raw extracts into empty stored tables: rows read, loaded, quarantined, skipped.
WITH d_employees AS (SELECT DISTINCT * FROM employees),
b_employees AS (
  SELECT *, COALESCE(
      id IS NULL
      OR full_name IS NULL
      OR COALESCE(length(full_name) > 255, false)
      OR COALESCE(length(role) > 100, false)
      OR COALESCE(length(email) > 255, false)
      OR COALESCE(length(phone) > 50, false)
      OR id IN (SELECT id FROM d_employees WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), false) AS bad
  FROM d_employees
),
g_employees AS (SELECT * FROM b_employees WHERE NOT bad),
d_customers AS (SELECT DISTINCT * FROM customers),
b_customers AS (
  SELECT *, COALESCE(
      id IS NULL
      OR company_name IS NULL
      OR industry IS NULL
      OR COALESCE(length(company_name) > 255, false)
      OR COALESCE(length(industry) > 100, false)
      OR COALESCE(length(country) > 100, false)
      OR COALESCE(length(city) > 100, false)
      OR COALESCE(length(contact_name) > 255, false)
      OR COALESCE(length(contact_email) > 255, false)
      OR COALESCE(length(contact_phone) > 50, false)
      OR id IN (SELECT id FROM d_customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), false) AS bad
  FROM d_customers
),
g_customers AS (SELECT * FROM b_customers WHERE NOT bad),
d_products AS (SELECT DISTINCT * FROM products),
b_products AS (
  SELECT *, COALESCE(
      id IS NULL
      OR code IS NULL
      OR name IS NULL
      OR category IS NULL
      OR unit_price IS NULL
      OR cost_price IS NULL
      OR COALESCE(length(code) > 100, false)
      OR COALESCE(length(name) > 255, false)
      OR COALESCE(length(category) > 100, false)
      OR COALESCE(length(unit) > 50, false)
      OR id IN (SELECT id FROM d_products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR COALESCE(code IN (SELECT code FROM d_products WHERE code IS NOT NULL GROUP BY code HAVING COUNT(DISTINCT id) > 1), false), false) AS bad
  FROM d_products
),
g_products AS (SELECT * FROM b_products WHERE NOT bad),
d_suppliers AS (SELECT DISTINCT * FROM suppliers),
b_suppliers AS (
  SELECT *, COALESCE(
      id IS NULL
      OR name IS NULL
      OR COALESCE(length(name) > 255, false)
      OR COALESCE(length(country) > 100, false)
      OR COALESCE(length(city) > 100, false)
      OR COALESCE(length(contact_name) > 255, false)
      OR COALESCE(length(contact_email) > 255, false)
      OR COALESCE(length(contact_phone) > 50, false)
      OR id IN (SELECT id FROM d_suppliers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1), false) AS bad
  FROM d_suppliers
),
g_suppliers AS (SELECT * FROM b_suppliers WHERE NOT bad),
d_sales_orders AS (SELECT DISTINCT * FROM sales_orders),
b_sales_orders AS (
  SELECT *, COALESCE(
      id IS NULL
      OR order_date IS NULL
      OR customer_id IS NULL
      OR COALESCE(length(status) > 50, false)
      OR (id, created_at) IN (SELECT (id, created_at) FROM d_sales_orders WHERE id IS NOT NULL GROUP BY id, created_at HAVING COUNT(*) > 1)
      OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM g_customers))
      OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM g_employees)), false) AS bad
  FROM d_sales_orders
),
g_sales_orders AS (
  SELECT * FROM b_sales_orders WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
),
d_sales_order_items AS (SELECT DISTINCT * FROM sales_order_items),
b_sales_order_items AS (
  SELECT *, COALESCE(
      id IS NULL
      OR order_id IS NULL
      OR product_id IS NULL
      OR quantity IS NULL
      OR unit_price IS NULL
      OR id IN (SELECT id FROM d_sales_order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR (order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM g_sales_orders))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM g_products)), false) AS bad
  FROM d_sales_order_items
),
g_sales_order_items AS (SELECT * FROM b_sales_order_items WHERE NOT bad),
d_invoices AS (SELECT DISTINCT * FROM invoices),
b_invoices AS (
  SELECT *, COALESCE(
      id IS NULL
      OR invoice_number IS NULL
      OR issue_date IS NULL
      OR due_date IS NULL
      OR total_amount IS NULL
      OR COALESCE(length(invoice_number) > 100, false)
      OR COALESCE(length(status) > 50, false)
      OR id IN (SELECT id FROM d_invoices WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR COALESCE(invoice_number IN (SELECT invoice_number FROM d_invoices WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING COUNT(DISTINCT id) > 1), false)
      OR (order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM g_sales_orders)), false) AS bad
  FROM d_invoices
),
g_invoices AS (SELECT * FROM b_invoices WHERE NOT bad),
d_payments AS (SELECT DISTINCT * FROM payments),
b_payments AS (
  SELECT *, COALESCE(
      id IS NULL
      OR invoice_id IS NULL
      OR payment_date IS NULL
      OR amount IS NULL
      OR COALESCE(length(method) > 50, false)
      OR id IN (SELECT id FROM d_payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR (invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM g_invoices)), false) AS bad
  FROM d_payments
),
g_payments AS (SELECT * FROM b_payments WHERE NOT bad),
d_purchase_orders AS (SELECT DISTINCT * FROM purchase_orders),
b_purchase_orders AS (
  SELECT *, COALESCE(
      id IS NULL
      OR order_date IS NULL
      OR COALESCE(length(status) > 50, false)
      OR id IN (SELECT id FROM d_purchase_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR (supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM g_suppliers)), false) AS bad
  FROM d_purchase_orders
),
g_purchase_orders AS (SELECT * FROM b_purchase_orders WHERE NOT bad),
d_purchase_order_items AS (SELECT DISTINCT * FROM purchase_order_items),
b_purchase_order_items AS (
  SELECT *, COALESCE(
      id IS NULL
      OR quantity IS NULL
      OR unit_price IS NULL
      OR id IN (SELECT id FROM d_purchase_order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR (order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM g_purchase_orders))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM g_products)), false) AS bad
  FROM d_purchase_order_items
),
g_purchase_order_items AS (SELECT * FROM b_purchase_order_items WHERE NOT bad),
d_inventory_movements AS (SELECT DISTINCT * FROM inventory_movements),
b_inventory_movements AS (
  SELECT *, COALESCE(
      id IS NULL
      OR product_id IS NULL
      OR movement_type IS NULL
      OR quantity IS NULL
      OR movement_date IS NULL
      OR COALESCE(length(movement_type) > 50, false)
      OR id IN (SELECT id FROM d_inventory_movements WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM g_products)), false) AS bad
  FROM d_inventory_movements
),
g_inventory_movements AS (SELECT * FROM b_inventory_movements WHERE NOT bad),
d_operational_costs AS (SELECT DISTINCT * FROM operational_costs),
b_operational_costs AS (
  SELECT *, COALESCE(
      id IS NULL
      OR cost_date IS NULL
      OR category IS NULL
      OR amount IS NULL
      OR COALESCE(length(category) > 100, false)
      OR id IN (SELECT id FROM d_operational_costs WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
      OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM g_employees)), false) AS bad
  FROM d_operational_costs
),
g_operational_costs AS (SELECT * FROM b_operational_costs WHERE NOT bad)
SELECT 'employees' AS table_name, (SELECT COUNT(*) FROM employees)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_employees
UNION ALL
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_customers
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM products)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_products
UNION ALL
SELECT 'suppliers' AS table_name, (SELECT COUNT(*) FROM suppliers)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_suppliers
UNION ALL
SELECT 'sales_orders' AS table_name, (SELECT COUNT(*) FROM sales_orders)::BIGINT AS rows_read, (SELECT COUNT(*) FROM g_sales_orders)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, (COUNT(*) FILTER (WHERE NOT bad) - (SELECT COUNT(*) FROM g_sales_orders))::BIGINT AS rows_skipped FROM b_sales_orders
UNION ALL
SELECT 'sales_order_items' AS table_name, (SELECT COUNT(*) FROM sales_order_items)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_sales_order_items
UNION ALL
SELECT 'invoices' AS table_name, (SELECT COUNT(*) FROM invoices)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_invoices
UNION ALL
SELECT 'payments' AS table_name, (SELECT COUNT(*) FROM payments)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_payments
UNION ALL
SELECT 'purchase_orders' AS table_name, (SELECT COUNT(*) FROM purchase_orders)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_purchase_orders
UNION ALL
SELECT 'purchase_order_items' AS table_name, (SELECT COUNT(*) FROM purchase_order_items)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_purchase_order_items
UNION ALL
SELECT 'inventory_movements' AS table_name, (SELECT COUNT(*) FROM inventory_movements)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_inventory_movements
UNION ALL
SELECT 'operational_costs' AS table_name, (SELECT COUNT(*) FROM operational_costs)::BIGINT AS rows_read, COUNT(*) FILTER (WHERE NOT bad)::BIGINT AS rows_loaded, COUNT(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_skipped FROM b_operational_costs
