-- Per object: staff rows, distinct payload rows and payload rows shared by several deliveries.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, p.src || '.' || p.ext AS object_name FROM m
  WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'parquet')
), per AS (
  SELECT v.object_name, s.employee_id, s.full_name, s.email, s.dept_code, s.hire_date, s.salary, s.manager_id, s.notes,
         count(*) AS n, count(DISTINCT s.file_id) AS k
  FROM staff_rows s JOIN v ON s.file_id = v.file_id
  GROUP BY ALL
)
SELECT o.object_name, coalesce(sum(per.n), 0)::BIGINT AS rows, count(per.object_name)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE per.k >= 2)::BIGINT AS shared_rows, coalesce(max(per.k), 0)::BIGINT AS max_deliveries
FROM (SELECT DISTINCT object_name FROM v) o LEFT JOIN per ON o.object_name = per.object_name
GROUP BY o.object_name
