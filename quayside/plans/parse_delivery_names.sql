-- Split each distinct landed file name into source, stamp, extension, object name and hour path.
WITH f AS (
  SELECT file_id, any_value(file_name) AS file_name FROM landed_files GROUP BY file_id
), m AS (
  SELECT file_id, file_name,
         regexp_extract(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$', ['src', 'd', 't', 'ext']) AS p,
         regexp_matches(file_name, '^(.+)_([0-9]{8})T([0-9]{6})\.([\p{L}\p{Nd}]+)$') AS ok
  FROM f
), s AS (
  SELECT *, CASE WHEN ok THEN try_strptime(p.d || p.t, '%Y%m%d%H%M%S') END AS stamp FROM m
)
SELECT file_id, file_name, stamp IS NOT NULL AS valid,
       CASE WHEN stamp IS NOT NULL THEN p.src END AS source,
       stamp::TIMESTAMP AS stamp,
       CASE WHEN stamp IS NOT NULL THEN p.ext END AS ext,
       CASE WHEN stamp IS NOT NULL THEN p.src || '.' || p.ext END AS object_name,
       CASE WHEN stamp IS NOT NULL THEN strftime(stamp, '%Y/%m/%d/%H') END AS partition_path
FROM s
