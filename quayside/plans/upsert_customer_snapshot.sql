-- Lake current state (latest version per customer) merged with the source; the later version wins, ties to the source.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC, year DESC, month DESC, day DESC,
                                 hour DESC, row_guid DESC) AS rn
    FROM crm_lake_customers) WHERE rn = 1
)
SELECT s.customer_id, s.title, s.first_name, s.middle_name, s.last_name, s.company_name, s.sales_rep, s.email, s.phone,
       s.balance, s.modified_date, s.row_guid
FROM crm_customers s LEFT JOIN cur c ON s.customer_id = c.customer_id
WHERE c.customer_id IS NULL OR c.modified_date <= s.modified_date
UNION ALL
SELECT c.customer_id, c.title, c.first_name, c.middle_name, c.last_name, c.company_name, c.sales_rep, c.email, c.phone,
       c.balance, c.modified_date, c.row_guid
FROM cur c LEFT JOIN crm_customers s ON s.customer_id = c.customer_id
WHERE s.customer_id IS NULL OR c.modified_date > s.modified_date
