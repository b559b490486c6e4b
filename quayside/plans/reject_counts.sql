-- Rows read, rows kept after removing repeats inside each delivery, and rows removed.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'parquet')
), s AS (
  SELECT file_id, count(*) AS n,
         count(DISTINCT (employee_id, full_name, email, dept_code, hire_date, salary, manager_id, notes)) AS k
  FROM staff_rows GROUP BY file_id
)
SELECT v.file_id, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(s.k, 0)::BIGINT AS target_count,
       (coalesce(s.n, 0) - coalesce(s.k, 0))::BIGINT AS reject_count
FROM v LEFT JOIN s ON v.file_id = s.file_id
