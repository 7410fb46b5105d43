-- Active customers without contact fields.
WITH c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT id AS customer_id, company_name, industry, city, country, credit_limit, is_active,
       CAST(created_at AS DATE) AS created_date
FROM c WHERE is_active
