-- Source rows at or below the lake's mark that the lake does not hold.
WITH mark AS (SELECT max(modified_date) AS m FROM crm_lake_customers),
v AS (SELECT customer_id, count(*) AS n, max(modified_date) AS latest FROM crm_lake_customers GROUP BY customer_id)
SELECT s.customer_id, s.modified_date, coalesce(v.n, 0)::BIGINT AS lake_versions, v.latest AS lake_latest
FROM crm_customers s CROSS JOIN mark
LEFT JOIN v ON s.customer_id = v.customer_id
WHERE s.modified_date <= mark.m
  AND NOT EXISTS (SELECT 1 FROM crm_lake_customers l WHERE l.customer_id = s.customer_id AND l.modified_date = s.modified_date)
