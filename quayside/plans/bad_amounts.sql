-- Staff rows of valid tabular deliveries whose present salary is not a plain decimal number.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'parquet')
)
SELECT s.file_id, s.employee_id, s.salary
FROM staff_rows s JOIN v ON s.file_id = v.file_id
WHERE s.salary IS NOT NULL
  AND NOT regexp_matches(regexp_replace(s.salary, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
