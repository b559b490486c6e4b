-- Customers whose current lake rows (latest modified_date, then latest hour) differ from the source, and in which columns.
WITH current_rows AS (
  SELECT * FROM crm_lake_customers
  QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY modified_date DESC, year DESC, month DESC, day DESC, hour DESC) = 1
), changed AS (
  SELECT s.customer_id, s.modified_date AS source_modified, max(l.modified_date) AS lake_modified,
         list_filter([
         CASE WHEN NOT bool_or(s.title IS NOT DISTINCT FROM l.title) THEN 'title' END,
         CASE WHEN NOT bool_or(s.first_name IS NOT DISTINCT FROM l.first_name) THEN 'first_name' END,
         CASE WHEN NOT bool_or(s.middle_name IS NOT DISTINCT FROM l.middle_name) THEN 'middle_name' END,
         CASE WHEN NOT bool_or(s.last_name IS NOT DISTINCT FROM l.last_name) THEN 'last_name' END,
         CASE WHEN NOT bool_or(s.company_name IS NOT DISTINCT FROM l.company_name) THEN 'company_name' END,
         CASE WHEN NOT bool_or(s.sales_rep IS NOT DISTINCT FROM l.sales_rep) THEN 'sales_rep' END,
         CASE WHEN NOT bool_or(s.email IS NOT DISTINCT FROM l.email) THEN 'email' END,
         CASE WHEN NOT bool_or(s.phone IS NOT DISTINCT FROM l.phone) THEN 'phone' END,
         CASE WHEN NOT bool_or(s.balance IS NOT DISTINCT FROM l.balance) THEN 'balance' END,
         CASE WHEN NOT bool_or(s.modified_date IS NOT DISTINCT FROM l.modified_date) THEN 'modified_date' END,
         CASE WHEN NOT bool_or(s.row_guid IS NOT DISTINCT FROM l.row_guid) THEN 'row_guid' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM crm_customers s JOIN current_rows l ON l.customer_id = s.customer_id
  GROUP BY s.customer_id, s.modified_date
)
SELECT customer_id, 'Changed' AS difference, changed_columns, source_modified, lake_modified
FROM changed WHERE len(changed_columns) > 0
UNION ALL
SELECT customer_id, 'MissingInLake', [], modified_date, NULL
FROM crm_customers WHERE customer_id NOT IN (SELECT customer_id FROM crm_lake_customers)
UNION ALL
SELECT customer_id, 'MissingInSource', [], NULL, max(modified_date)
FROM current_rows WHERE customer_id NOT IN (SELECT customer_id FROM crm_customers)
GROUP BY customer_id
