-- Per valid tabular delivery after curation: rows, missing cells and duplicate rows left.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'parquet')
), cur AS (
  SELECT file_id, employee_id, full_name, email, dept_code,
         CASE WHEN regexp_matches(hire_date, '^[0-9]{2}-[0-9]{2}-[0-9]{2}$')
              THEN strftime(try_strptime('20' || substr(hire_date, 7, 2) || '-' || substr(hire_date, 4, 2) || '-' || substr(hire_date, 1, 2), '%Y-%m-%d'), '%m-%d-%Y')
         END AS hire_date,
         salary, manager_id, notes
  FROM (SELECT DISTINCT s.* FROM staff_rows s JOIN v ON s.file_id = v.file_id)
), agg AS (
  SELECT file_id, count(*) AS rows,
         sum((employee_id IS NULL)::INT + (full_name IS NULL)::INT + (email IS NULL)::INT + (dept_code IS NULL)::INT +
             (hire_date IS NULL)::INT + (salary IS NULL)::INT + (manager_id IS NULL)::INT + (notes IS NULL)::INT) AS cells,
         count(DISTINCT (employee_id, full_name, email, dept_code, hire_date, salary, manager_id, notes)) AS distinct_rows
  FROM cur GROUP BY file_id
)
SELECT v.file_id, coalesce(rows, 0)::BIGINT AS rows, 8 AS columns, coalesce(cells, 0)::BIGINT AS missing_cells,
       CASE WHEN coalesce(rows, 0) > 0 THEN cells / (8.0 * rows) END AS missing_share,
       (coalesce(rows, 0) - coalesce(distinct_rows, 0))::BIGINT AS duplicate_rows
FROM v LEFT JOIN agg ON v.file_id = agg.file_id
