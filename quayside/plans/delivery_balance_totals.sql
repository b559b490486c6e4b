-- Exact and truncated balance totals of every valid, supported delivery (salary column).
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), d AS (
  SELECT file_id, p.ext AS format FROM m
  WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL AND p.ext IN ('csv', 'json', 'xml', 'parquet')
), vals AS (
  SELECT s.file_id, s.salary AS v FROM staff_rows s JOIN d ON s.file_id = d.file_id AND d.format IN ('csv', 'parquet')
  UNION ALL
  SELECT t.file_id,
         CASE WHEN d.format = 'json' AND json_valid(t.line) AND starts_with(trim(t.line), '{') AND ends_with(trim(t.line), '}')
                THEN json_extract_string(t.line, '$.salary')
              WHEN d.format = 'xml' AND regexp_matches(t.line, '</employee>\s*$')
                THEN regexp_extract(t.line, '<salary>([^<]*)</salary>', 1)
         END
  FROM text_lines t JOIN d ON t.file_id = d.file_id
  WHERE (d.format = 'json' AND t.line <> '') OR (d.format = 'xml' AND starts_with(t.line, '<employee>'))
), ok AS (
  SELECT file_id,
         CASE WHEN regexp_matches(regexp_replace(v, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
              THEN regexp_replace(v, '^\s+|\s+$', '', 'g')::DECIMAL(28, 6) END AS x
  FROM vals
)
SELECT d.file_id, count(ok.x)::BIGINT AS counted,
       coalesce(sum(ok.x), 0)::DECIMAL(38, 2) AS exact_total,
       trunc(coalesce(sum(ok.x), 0))::BIGINT AS balance
FROM d LEFT JOIN ok ON d.file_id = ok.file_id
GROUP BY d.file_id
