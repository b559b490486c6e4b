-- One row per valid delivery plus one per contracted object without one, with measures,
-- the chosen declaration (by file name, else object-level) and the chosen contract.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, file_name, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, file_name, p.src || '.' || p.ext AS object_name,
         CASE WHEN p.ext IN ('csv', 'json', 'xml', 'parquet') THEN p.ext END AS format
  FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL
), vals AS (
  SELECT s.file_id, s.salary AS v FROM staff_rows s JOIN v ON s.file_id = v.file_id AND v.format IN ('csv', 'parquet')
  UNION ALL
  SELECT t.file_id,
         CASE WHEN v.format = 'json' AND json_valid(t.line) AND starts_with(trim(t.line), '{') AND ends_with(trim(t.line), '}')
                THEN json_extract_string(t.line, '$.salary')
              WHEN v.format = 'xml' AND regexp_matches(t.line, '</employee>\s*$')
                THEN regexp_extract(t.line, '<salary>([^<]*)</salary>', 1)
         END
  FROM text_lines t JOIN v ON t.file_id = v.file_id
  WHERE (v.format = 'json' AND t.line <> '') OR (v.format = 'xml' AND starts_with(t.line, '<employee>'))
), meas AS (
  SELECT file_id, count(*) AS records,
         sum(CASE WHEN regexp_matches(regexp_replace(v, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
                  THEN regexp_replace(v, '^\s+|\s+$', '', 'g')::DECIMAL(28, 6) END) AS total
  FROM vals GROUP BY file_id
), r AS (
  SELECT v.object_name, v.file_id, v.file_name, v.format,
         CASE WHEN v.format IS NOT NULL THEN coalesce(meas.records, 0) END::BIGINT AS records,
         CASE WHEN v.format IS NOT NULL THEN trunc(coalesce(meas.total, 0)) END::BIGINT AS balance
  FROM v LEFT JOIN meas ON v.file_id = meas.file_id
  UNION ALL
  SELECT DISTINCT c.object_name, NULL, NULL, NULL, NULL, NULL
  FROM feed_contracts c WHERE c.object_name NOT IN (SELECT object_name FROM v)
), c1 AS (
  SELECT r.object_name, r.file_id, d.declared_count, d.declared_balance, d.declared_size, d.arrival_time
  FROM r JOIN declared_deliveries d ON d.delivery = r.file_name
), c2 AS (
  SELECT r.object_name, r.file_id, d.declared_count, d.declared_balance, d.declared_size, d.arrival_time
  FROM r JOIN declared_deliveries d ON d.delivery IS NULL AND d.object_name = r.object_name
  WHERE NOT EXISTS (SELECT 1 FROM declared_deliveries x WHERE r.file_name IS NOT NULL AND x.delivery = r.file_name)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_name, file_id ORDER BY arrival_time DESC NULLS LAST,
                               declared_count DESC NULLS LAST, declared_balance DESC NULLS LAST, declared_size DESC NULLS LAST) AS rn
  FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2)
), ch AS (SELECT * FROM ranked WHERE rn = 1),
k AS (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY buffer_minutes ASC NULLS LAST, min_rows ASC NULLS LAST,
                               max_rows ASC NULLS LAST, expected_size ASC NULLS LAST, expected_time ASC NULLS LAST,
                               balance_column ASC NULLS FIRST) AS rn
  FROM feed_contracts
), kc AS (SELECT * FROM k WHERE rn = 1)
SELECT r.object_name, r.file_id, r.file_name, r.format, r.records, r.balance,
       ch.declared_count, ch.declared_balance, ch.arrival_time,
       kc.min_rows, kc.max_rows, kc.expected_time, kc.buffer_minutes
FROM r
LEFT JOIN ch ON ch.object_name = r.object_name AND ch.file_id IS NOT DISTINCT FROM r.file_id
LEFT JOIN kc ON kc.object_name = r.object_name
