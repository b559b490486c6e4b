-- Per object: whole minutes from each valid delivery's stamp to its landing, and deliveries later than an hour.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name, any_value(landed_time) AS landed_time FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, landed_time,
         regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p
  FROM f WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
), v AS (
  SELECT p.src || '.' || p.ext AS object_name,
         floor(trunc(epoch_us(landed_time - try_strptime(p.d || p.t, '%Y%m%d%H%M%S')) / 1000000.0) / 60)::BIGINT AS minutes
  FROM m WHERE try_strptime(p.d || p.t, '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT object_name, count(*)::BIGINT AS deliveries, count(*) FILTER (WHERE minutes > 60)::BIGINT AS late_deliveries,
       min(minutes) AS min_minutes, quantile_disc(minutes, 0.5)::BIGINT AS median_minutes, max(minutes) AS max_minutes
FROM v GROUP BY object_name
