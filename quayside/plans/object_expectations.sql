-- Every valid delivery with its chosen declaration (by file name, else by object) and contract.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, file_name, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, file_name, p.src || '.' || p.ext AS object_name FROM m
  WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL
), c1 AS (
  SELECT v.file_id, d.declared_count, d.declared_balance, d.declared_size, d.arrival_time
  FROM v JOIN declared_deliveries d ON d.delivery = v.file_name
), c2 AS (
  SELECT v.file_id, d.declared_count, d.declared_balance, d.declared_size, d.arrival_time
  FROM v JOIN declared_deliveries d ON d.delivery IS NULL AND d.object_name = v.object_name
  WHERE v.file_id NOT IN (SELECT file_id FROM c1)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY arrival_time DESC NULLS LAST, declared_count DESC NULLS LAST,
                                declared_balance DESC NULLS LAST, declared_size DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY file_id) AS n
  FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2)
), ch AS (SELECT * FROM ranked WHERE rn = 1),
k AS (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY buffer_minutes ASC NULLS LAST, min_rows ASC NULLS LAST,
                               max_rows ASC NULLS LAST, expected_size ASC NULLS LAST, expected_time ASC NULLS LAST,
                               balance_column ASC NULLS FIRST) AS rn
  FROM feed_contracts
), kc AS (SELECT * FROM k WHERE rn = 1)
SELECT v.file_id, v.object_name, ch.file_id IS NOT NULL AS declared_match, coalesce(ch.n, 0)::BIGINT AS declarations,
       ch.declared_count, ch.declared_balance, ch.declared_size, ch.arrival_time,
       kc.object_name IS NOT NULL AS contract_match, kc.balance_column, kc.min_rows, kc.max_rows, kc.expected_size,
       kc.expected_time, kc.buffer_minutes
FROM v LEFT JOIN ch ON v.file_id = ch.file_id LEFT JOIN kc ON v.object_name = kc.object_name
