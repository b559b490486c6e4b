-- Arrival window of each feed contract as times of day on a wrapping 24-hour clock.
WITH c AS (
  SELECT object_name, buffer_minutes,
         hour(expected_time) * 3600 + minute(expected_time) * 60 + second(expected_time) AS e
  FROM feed_contracts
), fmt AS (
  SELECT object_name, buffer_minutes,
         ((e - buffer_minutes * 60) % 86400 + 86400) % 86400 AS lo_s, e AS e_s,
         ((e + buffer_minutes * 60) % 86400 + 86400) % 86400 AS hi_s
  FROM c
)
SELECT object_name, buffer_minutes,
       lpad((lo_s // 3600)::VARCHAR, 2, '0') || ':' || lpad((lo_s % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((lo_s % 60)::VARCHAR, 2, '0') AS lo,
       lpad((e_s // 3600)::VARCHAR, 2, '0') || ':' || lpad((e_s % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((e_s % 60)::VARCHAR, 2, '0') AS expected,
       lpad((hi_s // 3600)::VARCHAR, 2, '0') || ':' || lpad((hi_s % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((hi_s % 60)::VARCHAR, 2, '0') AS hi
FROM fmt
