-- Per contracted object: unbroken stretches of dates without a valid delivery, and how many of them were announced.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT file_id, p.src || '.' || p.ext AS object_name, try_strptime(p.d || p.t, '%Y%m%d%H%M%S')::DATE AS day
  FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL
), dates AS (
  SELECT unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM v
), missed AS (
  SELECT c.object_name, d.day FROM (SELECT DISTINCT object_name FROM feed_contracts) c CROSS JOIN dates d
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.object_name = c.object_name AND v.day = d.day)
), announced AS (
  SELECT DISTINCT p.src || '.' || p.ext AS object_name, try_strptime(p.d || p.t, '%Y%m%d%H%M%S')::DATE AS day
  FROM (
    SELECT regexp_extract(delivery, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
    FROM declared_deliveries WHERE regexp_matches(delivery, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
  )
), islands AS (
  SELECT m.object_name, m.day, a.day AS announced_day,
         m.day - row_number() OVER (PARTITION BY m.object_name ORDER BY m.day)::INTEGER AS island
  FROM missed m LEFT JOIN announced a ON a.object_name = m.object_name AND a.day = m.day
)
SELECT object_name, min(day) AS from_date, max(day) AS to_date, count(*)::BIGINT AS days, count(announced_day)::BIGINT AS announced_days
FROM islands GROUP BY object_name, island
