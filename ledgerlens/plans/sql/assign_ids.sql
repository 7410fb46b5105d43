-- Consecutive new ids for current operating costs by load time, then id.
WITH oc AS (
  SELECT * FROM operational_costs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT id, CAST(row_number() OVER (ORDER BY created_at, id) AS BIGINT) AS new_id FROM oc
