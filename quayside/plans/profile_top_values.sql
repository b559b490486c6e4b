-- The five most frequent non-null values of each staff column, ties by value in code-point order.
WITH cells AS (
  UNPIVOT staff_rows ON employee_id, full_name, email, dept_code, hire_date, salary, manager_id, notes
  INTO NAME column_name VALUE value
), c AS (
  SELECT column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
), r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC) AS rk FROM c
)
SELECT column_name, rk::INT AS rank, value, n::BIGINT AS count, n / (SELECT count(*) FROM staff_rows) AS share
FROM r WHERE rk <= 5
