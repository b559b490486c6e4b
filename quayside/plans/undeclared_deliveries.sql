-- Valid deliveries without any candidate declaration, and declared deliveries that never landed.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, file_name, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, file_name, p.src || '.' || p.ext AS object_name FROM m
  WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT 'Undeclared' AS kind, v.file_name AS name, v.object_name
FROM v
WHERE NOT EXISTS (SELECT 1 FROM declared_deliveries d WHERE d.delivery = v.file_name)
  AND NOT EXISTS (SELECT 1 FROM declared_deliveries d WHERE d.delivery IS NULL AND d.object_name = v.object_name)
UNION ALL
SELECT 'Unlanded', delivery, min(object_name)
FROM declared_deliveries
WHERE delivery IS NOT NULL AND delivery NOT IN (SELECT file_name FROM v)
GROUP BY delivery
