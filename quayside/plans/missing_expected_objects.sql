-- Contracted objects with no valid delivery, and what senders declared for them.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), v AS (
  SELECT regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', 1) || '.' ||
         regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', 4) AS object_name
  FROM f
  WHERE regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$')
    AND try_strptime(regexp_extract(file_name, '_([0-9]{8})T([0-9]{6})\.[^.]+$', 1) || regexp_extract(file_name, '_([0-9]{8})T([0-9]{6})\.[^.]+$', 2), '%Y%m%d%H%M%S') IS NOT NULL
), c AS (SELECT DISTINCT object_name FROM feed_contracts)
SELECT c.object_name,
       (SELECT count(*) FROM declared_deliveries d WHERE d.object_name = c.object_name)::BIGINT AS declarations,
       (SELECT max(arrival_time) FROM declared_deliveries d WHERE d.object_name = c.object_name) AS last_declared_arrival
FROM c WHERE c.object_name NOT IN (SELECT object_name FROM v)
