-- Sales by month, industry and category with every subtotal.
WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1),
i AS (SELECT * FROM sales_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
s AS (SELECT date_trunc('month', o.order_date)::DATE AS month, c.industry, p.category, c.id AS customer_id, o.id AS order_id,
             i.quantity, i.quantity * COALESCE(i.unit_price, 0) AS revenue
      FROM i JOIN o ON o.id = i.order_id JOIN customers c ON c.id = o.customer_id JOIN products p ON p.id = i.product_id)
SELECT ['month,industry,category', 'month,industry', 'month,category', 'month', 'industry,category', 'industry',
        'category', 'total'][1 + GROUPING(month, industry, category)] AS level,
       month, industry, category, COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT order_id) AS orders,
       SUM(quantity)::BIGINT AS quantity, SUM(revenue)::DECIMAL(38,2) AS revenue
FROM s GROUP BY CUBE (month, industry, category) HAVING COUNT(*) > 0
