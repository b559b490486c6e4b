-- Records and distinct records of every valid delivery in a supported format.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, file_name,
         regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f
  WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), d AS (
  SELECT file_id, p.src || '.' || p.ext AS object_name, p.ext AS format FROM m
  WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'json', 'xml', 'parquet')
), staff AS (
  SELECT s.file_id, count(*) AS records,
         count(DISTINCT (employee_id, full_name, email, dept_code, hire_date, salary, manager_id, notes)) AS distinct_records
  FROM staff_rows s JOIN d ON s.file_id = d.file_id AND d.format IN ('csv', 'parquet')
  GROUP BY s.file_id
), lines AS (
  SELECT t.file_id, count(*) AS records, count(DISTINCT line) AS distinct_records
  FROM text_lines t JOIN d ON t.file_id = d.file_id
  WHERE (d.format = 'json' AND line <> '') OR (d.format = 'xml' AND starts_with(line, '<employee>'))
  GROUP BY t.file_id
)
SELECT d.file_id, d.object_name, d.format,
       coalesce(staff.records, lines.records, 0)::BIGINT AS records,
       coalesce(staff.distinct_records, lines.distinct_records, 0)::BIGINT AS distinct_records
FROM d LEFT JOIN staff ON d.file_id = staff.file_id LEFT JOIN lines ON d.file_id = lines.file_id
