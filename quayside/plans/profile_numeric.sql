-- Numeric profile of the estate's figures: moments, linear-interpolation quartiles and zeros.
WITH v AS (
  SELECT 'crm_customers' AS table_name, 'balance' AS column_name, x FROM (SELECT balance::DOUBLE AS x FROM crm_customers)
  UNION ALL
  SELECT 'declared_deliveries' AS table_name, 'declared_count' AS column_name, x FROM (SELECT declared_count::DOUBLE AS x FROM declared_deliveries)
  UNION ALL
  SELECT 'declared_deliveries' AS table_name, 'declared_balance' AS column_name, x FROM (SELECT declared_balance::DOUBLE AS x FROM declared_deliveries)
  UNION ALL
  SELECT 'declared_deliveries' AS table_name, 'declared_size' AS column_name, x FROM (SELECT declared_size::DOUBLE AS x FROM declared_deliveries)
  UNION ALL
  SELECT 'landed_files' AS table_name, 'size_bytes' AS column_name, x FROM (SELECT size_bytes::DOUBLE AS x FROM landed_files)
), m AS (
  SELECT table_name, column_name, avg(x) AS mu FROM v GROUP BY table_name, column_name
), c AS (
  SELECT v.table_name, v.column_name, count(x) AS n, count(*) FILTER (WHERE x IS NULL) AS nulls, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS mn,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS mx,
         count(*) FILTER (WHERE x = 0) AS zeros,
         avg(power(x - m.mu, 2)) AS m2, avg(power(x - m.mu, 3)) AS m3, avg(power(x - m.mu, 4)) AS m4
  FROM v JOIN m ON v.table_name = m.table_name AND v.column_name = m.column_name
  GROUP BY v.table_name, v.column_name
)
SELECT table_name, column_name, n::BIGINT AS n, nulls::BIGINT AS nulls, mean, stddev, mn AS min, p25, p50, p75, mx AS max,
       zeros::BIGINT AS zeros,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis
FROM c
