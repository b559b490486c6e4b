-- Per JSON delivery: non-blank lines, malformed lines, and records with extra keys, missing keys or salary as text.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), d AS (
  SELECT file_id FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext = 'json'
), l AS (
  SELECT t.file_id, t.line,
         json_valid(t.line) AND starts_with(trim(t.line), '{') AND ends_with(trim(t.line), '}') AS ok
  FROM text_lines t JOIN d ON t.file_id = d.file_id
  WHERE t.line <> ''
), k AS (
  SELECT file_id, ok,
         CASE WHEN ok THEN json_keys(line) END AS keys,
         CASE WHEN ok THEN json_type(line, '$.salary') END AS salary_type
  FROM l
), c AS (
  SELECT file_id, count(*) AS records,
         count(*) FILTER (WHERE NOT ok) AS malformed,
         count(*) FILTER (WHERE ok AND len(list_filter(keys, lambda x: NOT list_contains(
             ['employee_id', 'name', 'email', 'dept', 'hire_date', 'salary', 'address', 'skills'], x))) > 0) AS extra_field,
         count(*) FILTER (WHERE ok AND len(list_filter(
             ['employee_id', 'name', 'email', 'dept', 'hire_date', 'salary', 'address', 'skills'], lambda x: NOT list_contains(keys, x))) > 0) AS missing_field,
         count(*) FILTER (WHERE ok AND salary_type = 'VARCHAR') AS salary_as_text
  FROM k GROUP BY file_id
)
SELECT d.file_id, coalesce(records, 0)::BIGINT AS records, coalesce(malformed, 0)::BIGINT AS malformed,
       coalesce(extra_field, 0)::BIGINT AS extra_field, coalesce(missing_field, 0)::BIGINT AS missing_field,
       coalesce(salary_as_text, 0)::BIGINT AS salary_as_text
FROM d LEFT JOIN c ON d.file_id = c.file_id
