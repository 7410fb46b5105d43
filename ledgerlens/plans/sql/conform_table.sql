-- Customers batch conformed to the declared schema (all columns present).
SELECT CAST(id AS BIGINT) AS id, company_name, industry, country, city, contact_name, contact_email,
       contact_phone, CAST(credit_limit AS DECIMAL(12,2)) AS credit_limit, is_active, created_at
FROM customers
