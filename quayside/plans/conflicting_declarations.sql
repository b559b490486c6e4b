-- Valid deliveries with two or more candidate declarations: how they differ and which one wins.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, file_name, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, file_name, p.src || '.' || p.ext AS object_name FROM m
  WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL
), c1 AS (
  SELECT v.file_id, v.file_name, d.declared_count, d.declared_balance, d.declared_size, d.arrival_time
  FROM v JOIN declared_deliveries d ON d.delivery = v.file_name
), c2 AS (
  SELECT v.file_id, v.file_name, d.declared_count, d.declared_balance, d.declared_size, d.arrival_time
  FROM v JOIN declared_deliveries d ON d.delivery IS NULL AND d.object_name = v.object_name
  WHERE v.file_id NOT IN (SELECT file_id FROM c1)
), c AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY arrival_time DESC NULLS LAST, declared_count DESC NULLS LAST,
                               declared_balance DESC NULLS LAST, declared_size DESC NULLS LAST) AS rn
  FROM c
)
SELECT file_id, any_value(file_name) AS file_name, count(*)::BIGINT AS declarations,
       count(DISTINCT declared_count)::BIGINT AS distinct_counts, count(DISTINCT declared_balance)::BIGINT AS distinct_balances,
       count(DISTINCT declared_size)::BIGINT AS distinct_sizes,
       max(declared_count) FILTER (WHERE rn = 1) AS chosen_count, max(arrival_time) FILTER (WHERE rn = 1) AS chosen_arrival
FROM ranked GROUP BY file_id HAVING count(*) >= 2
