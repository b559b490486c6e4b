-- Per tabular delivery: employees who joined, departed, changed or stayed the same since the object's previous delivery.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, p.src || '.' || p.ext AS object_name,
         lag(file_id) OVER (PARTITION BY p.src || '.' || p.ext ORDER BY p.d || p.t, file_id) AS previous_file_id
  FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'parquet')
), own AS (
  SELECT file_id, employee_id,
         list(DISTINCT coalesce(to_json([full_name, email, dept_code, hire_date, salary, manager_id, notes])::VARCHAR, '')) AS found
  FROM staff_rows WHERE employee_id IS NOT NULL GROUP BY file_id, employee_id
), sorted AS (
  SELECT file_id, employee_id, list_sort(found) AS found FROM own
), pairs AS (
  SELECT v.file_id, h.found AS here, NULL AS there FROM v JOIN sorted h ON h.file_id = v.file_id
  WHERE NOT EXISTS (SELECT 1 FROM sorted t WHERE t.file_id = v.previous_file_id AND t.employee_id = h.employee_id)
  UNION ALL
  SELECT v.file_id, h.found, t.found FROM v JOIN sorted t ON t.file_id = v.previous_file_id
  LEFT JOIN sorted h ON h.file_id = v.file_id AND h.employee_id = t.employee_id
)
SELECT v.object_name, v.file_id, v.previous_file_id,
       count(*) FILTER (WHERE here IS NOT NULL AND there IS NULL)::BIGINT AS joined,
       count(*) FILTER (WHERE here IS NULL AND there IS NOT NULL)::BIGINT AS departed,
       count(*) FILTER (WHERE here <> there)::BIGINT AS changed,
       count(*) FILTER (WHERE here = there)::BIGINT AS unchanged
FROM v LEFT JOIN pairs ON pairs.file_id = v.file_id
GROUP BY v.object_name, v.file_id, v.previous_file_id
