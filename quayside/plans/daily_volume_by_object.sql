-- Deliveries and records per logical object and stamp date, empty deliveries counting 0.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), d AS (
  SELECT file_id, p.src || '.' || p.ext AS object_name, p.ext AS format,
         try_strptime(p.d || p.t, '%Y%m%d%H%M%S')::DATE AS stamp_date
  FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'json', 'xml', 'parquet')
), staff AS (
  SELECT s.file_id, count(*) AS records FROM staff_rows s JOIN d ON s.file_id = d.file_id AND d.format IN ('csv', 'parquet')
  GROUP BY s.file_id
), lines AS (
  SELECT t.file_id, count(*) AS records FROM text_lines t JOIN d ON t.file_id = d.file_id
  WHERE (d.format = 'json' AND line <> '') OR (d.format = 'xml' AND starts_with(line, '<employee>'))
  GROUP BY t.file_id
), r AS (
  SELECT d.object_name, d.stamp_date, d.file_id, coalesce(staff.records, lines.records, 0) AS records
  FROM d LEFT JOIN staff ON d.file_id = staff.file_id LEFT JOIN lines ON d.file_id = lines.file_id
)
SELECT object_name, stamp_date, count(DISTINCT file_id)::BIGINT AS deliveries, sum(records)::BIGINT AS records,
       min(records)::BIGINT AS min_records, max(records)::BIGINT AS max_records
FROM r GROUP BY object_name, stamp_date
