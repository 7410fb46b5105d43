-- Operating cost per month and category.
WITH oc AS (
  SELECT * FROM operational_costs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT CAST(date_trunc('month', cost_date) AS DATE) AS month, category,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_cost
FROM oc
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
