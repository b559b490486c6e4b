-- Latest modified_date in the customer lake and the lake's row count.
SELECT max(modified_date) AS mark, count(*)::BIGINT AS lake_rows FROM crm_lake_customers
