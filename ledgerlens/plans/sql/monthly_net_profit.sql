-- Monthly gross profit minus operating costs, for months with both.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), i AS (
  SELECT DISTINCT * FROM sales_order_items
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), oc AS (
  SELECT * FROM operational_costs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), gp AS (
  SELECT date_trunc('month', o.order_date) AS month,
         SUM(i.quantity * COALESCE(i.unit_price, 0)) - SUM(i.quantity * p.cost_price) AS gross_profit
  FROM i JOIN o ON i.order_id = o.id JOIN p ON i.product_id = p.id
  GROUP BY 1
), costs AS (
  SELECT date_trunc('month', cost_date) AS month, SUM(amount) AS total_costs
  FROM oc GROUP BY 1
)
SELECT CAST(gp.month AS DATE) AS month,
       CAST(gp.gross_profit AS DECIMAL(38,2)) AS gross_profit,
       CAST(costs.total_costs AS DECIMAL(38,2)) AS total_costs,
       CAST(gp.gross_profit - costs.total_costs AS DECIMAL(38,2)) AS net_profit
FROM gp JOIN costs ON gp.month = costs.month
ORDER BY 1
