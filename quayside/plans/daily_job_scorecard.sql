-- Checks passed and failed per job id, delivery stamp date and rule, over every job's assignments.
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
), vals2 AS (
  SELECT s.file_id, s.salary AS v, (s.employee_id, s.full_name, s.email, s.dept_code, s.hire_date, s.salary, s.manager_id, s.notes)::VARCHAR AS rec,
         (s.employee_id, s.full_name, s.email, s.dept_code, s.hire_date, s.salary, s.manager_id, s.notes) AS rk
  FROM staff_rows s JOIN v ON s.file_id = v.file_id AND v.format IN ('csv', 'parquet')
), recs AS (
  SELECT file_id, v, rk::VARCHAR AS rk FROM vals2
  UNION ALL
  SELECT t.file_id,
         CASE WHEN v.format = 'json' AND json_valid(t.line) AND starts_with(trim(t.line), '{') AND ends_with(trim(t.line), '}')
                THEN json_extract_string(t.line, '$.salary')
              WHEN v.format = 'xml' AND regexp_matches(t.line, '</employee>\s*$')
                THEN regexp_extract(t.line, '<salary>([^<]*)</salary>', 1)
         END, t.line
  FROM text_lines t JOIN v ON t.file_id = v.file_id
  WHERE (v.format = 'json' AND t.line <> '') OR (v.format = 'xml' AND starts_with(t.line, '<employee>'))
), num AS (
  SELECT file_id, rk,
         CASE WHEN regexp_matches(regexp_replace(v, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
              THEN regexp_replace(v, '^\s+|\s+$', '', 'g')::DECIMAL(28, 6) END AS x
  FROM recs
), meas AS (
  SELECT file_id, count(*) AS records, sum(x) AS total FROM num GROUP BY file_id
), dmeas AS (
  SELECT file_id, count(*) AS distinct_records, sum(x) AS written_total FROM (SELECT DISTINCT file_id, rk, x FROM num) GROUP BY file_id
), r AS (
  SELECT v.object_name, v.file_id, v.file_name, v.format,
         CASE WHEN v.format IS NOT NULL THEN coalesce(meas.records, 0) END::BIGINT AS records,
         CASE WHEN v.format IS NOT NULL THEN coalesce(meas.total, 0) END AS total,
         CASE WHEN v.format IS NOT NULL THEN coalesce(dmeas.distinct_records, 0) END::BIGINT AS distinct_records,
         CASE WHEN v.format IS NOT NULL THEN coalesce(dmeas.written_total, 0) END AS written_total
  FROM v LEFT JOIN meas ON v.file_id = meas.file_id LEFT JOIN dmeas ON v.file_id = dmeas.file_id
  UNION ALL
  SELECT DISTINCT c.object_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL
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
, man AS (
SELECT r.object_name, r.file_id, r.file_name, r.records, r.total, r.distinct_records, r.written_total,
       ch.object_name IS NOT NULL AS declared, kc.object_name IS NOT NULL AS contracted,
       ch.declared_count, ch.declared_balance, ch.declared_size, kc.expected_size, kc.min_rows, kc.max_rows,
       ch.arrival_time, kc.expected_time, kc.buffer_minutes,
       EXISTS (SELECT 1 FROM declared_deliveries x WHERE x.object_name = r.object_name) AS declared_name
FROM r
LEFT JOIN ch ON ch.object_name = r.object_name AND ch.file_id IS NOT DISTINCT FROM r.file_id
LEFT JOIN kc ON kc.object_name = r.object_name
)
, t AS (
  SELECT *, hour(arrival_time) * 3600 + minute(arrival_time) * 60 + second(arrival_time) AS a,
         hour(expected_time) * 3600 + minute(expected_time) * 60 + second(expected_time) AS e
  FROM man
), o AS (
  SELECT *, ((a - e + 43200) % 86400 + 86400) % 86400 - 43200 AS off,
         CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract'
              WHEN arrival_time IS NULL OR expected_time IS NULL OR buffer_minutes IS NULL THEN 'NullValue' END AS treason
  FROM t
), fmt AS (
  SELECT *,
         lpad((a // 3600)::VARCHAR, 2, '0') || ':' || lpad((a % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((a % 60)::VARCHAR, 2, '0') AS a_txt,
         lpad((e // 3600)::VARCHAR, 2, '0') || ':' || lpad((e % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((e % 60)::VARCHAR, 2, '0') AS e_txt,
         ((e - buffer_minutes * 60) % 86400 + 86400) % 86400 AS lo_s, ((e + buffer_minutes * 60) % 86400 + 86400) % 86400 AS hi_s
  FROM o
), fmt2 AS (
  SELECT *,
         lpad((lo_s // 3600)::VARCHAR, 2, '0') || ':' || lpad((lo_s % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((lo_s % 60)::VARCHAR, 2, '0') AS lo_txt,
         lpad((hi_s // 3600)::VARCHAR, 2, '0') || ':' || lpad((hi_s % 3600 // 60)::VARCHAR, 2, '0') || ':' || lpad((hi_s % 60)::VARCHAR, 2, '0') AS hi_txt
  FROM fmt
)
, results AS (
  SELECT 1 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN declared_count IS NULL OR records IS NULL THEN 'NullValue' END) IS NULL AND (declared_count = records) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'ADLS' AS target_name, declared_count::VARCHAR AS source_value, records::VARCHAR AS target_value, 'Source Count' AS source_value_type,
         'Target Count' AS target_value_type, CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN declared_count IS NULL OR records IS NULL THEN 'NullValue' END AS reason
  FROM fmt2
  UNION ALL
  SELECT 2 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract' WHEN declared_balance IS NULL OR total IS NULL THEN 'NullValue' END) IS NULL AND (trunc(declared_balance) = trunc(total)) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'ADLS' AS target_name, trunc(declared_balance)::DECIMAL(38, 0)::VARCHAR AS source_value, trunc(total)::DECIMAL(38, 0)::VARCHAR AS target_value, 'Source Balance Amount' AS source_value_type,
         'Target Balance Amount' AS target_value_type, CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract' WHEN declared_balance IS NULL OR total IS NULL THEN 'NullValue' END AS reason
  FROM fmt2
  UNION ALL
  SELECT 3 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT contracted THEN 'NoContract' WHEN min_rows IS NULL OR max_rows IS NULL OR records IS NULL THEN 'NullValue' END) IS NULL AND (records BETWEEN min_rows AND max_rows) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'FileMetaDataTable' AS target_name, 'MinValue = ' || min_rows || ' and MaxValue = ' || max_rows AS source_value, records::VARCHAR AS target_value, 'Source Threshold Value' AS source_value_type,
         'Target Object Count' AS target_value_type, CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT contracted THEN 'NoContract' WHEN min_rows IS NULL OR max_rows IS NULL OR records IS NULL THEN 'NullValue' END AS reason
  FROM fmt2
  UNION ALL
  SELECT 4 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN NOT declared_name THEN 'NoDeclaration' END) IS NULL AND (declared_name) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'FileMetaDataTable' AS target_name, object_name AS source_value, CASE WHEN declared_name THEN object_name END AS target_value, 'Object Name' AS source_value_type,
         'Object Name' AS target_value_type, CASE WHEN NOT declared_name THEN 'NoDeclaration' END AS reason
  FROM fmt2
  UNION ALL
  SELECT 5 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract' WHEN declared_size IS NULL OR expected_size IS NULL THEN 'NullValue' END) IS NULL AND (declared_size = expected_size) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'FileMetaDataTable' AS target_name, declared_size::VARCHAR AS source_value, expected_size::VARCHAR AS target_value, 'Source Object Size' AS source_value_type,
         'Target Object Size' AS target_value_type, CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract' WHEN declared_size IS NULL OR expected_size IS NULL THEN 'NullValue' END AS reason
  FROM fmt2
  UNION ALL
  SELECT 6 AS rule_id, object_name, file_name AS delivery, CASE WHEN (treason) IS NOT NULL THEN 'Failed' WHEN off BETWEEN -60 * buffer_minutes AND 0 THEN 'On Time' ELSE 'Delay' END AS status, 'AuditTable' AS source_name,
         'ADLS' AS target_name, a_txt AS source_value, lo_txt || ' between ' || e_txt AS target_value, 'Source File Arrival Time' AS source_value_type,
         'Target File Arrival Time' AS target_value_type, treason AS reason
  FROM fmt2
  UNION ALL
  SELECT 7 AS rule_id, object_name, file_name AS delivery, CASE WHEN (treason) IS NULL AND (off > -60 * buffer_minutes AND off < 60 * buffer_minutes) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'ADLS' AS target_name, a_txt AS source_value, a_txt || ' present in between ' || lo_txt || ', ' || hi_txt AS target_value, 'Source Object Arrival Time' AS source_value_type,
         'Target Expected Time' AS target_value_type, treason AS reason
  FROM fmt2
  UNION ALL
  SELECT 8 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN declared_count IS NULL OR distinct_records IS NULL THEN 'NullValue' END) IS NULL AND (declared_count = distinct_records) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'ADLS' AS target_name, declared_count::VARCHAR AS source_value, distinct_records::VARCHAR AS target_value, 'Source Count' AS source_value_type,
         'Target Count' AS target_value_type, CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN declared_count IS NULL OR distinct_records IS NULL THEN 'NullValue' END AS reason
  FROM fmt2
  UNION ALL
  SELECT 9 AS rule_id, object_name, file_name AS delivery, CASE WHEN (CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract' WHEN declared_balance IS NULL OR written_total IS NULL THEN 'NullValue' END) IS NULL AND (trunc(declared_balance) = trunc(written_total)) THEN 'Passed' ELSE 'Failed' END AS status, 'AuditTable' AS source_name,
         'ADLS' AS target_name, trunc(declared_balance)::DECIMAL(38, 0)::VARCHAR AS source_value, trunc(written_total)::DECIMAL(38, 0)::VARCHAR AS target_value, 'Source Balance Amount' AS source_value_type,
         'Target Balance Amount' AS target_value_type, CASE WHEN file_id IS NULL THEN 'NoDelivery' WHEN NOT declared THEN 'NoDeclaration' WHEN NOT contracted THEN 'NoContract' WHEN declared_balance IS NULL OR written_total IS NULL THEN 'NullValue' END AS reason
  FROM fmt2
)
, assigned AS (
  SELECT r.job_id, r.rule_id FROM job_rules r
  WHERE r.rule_id BETWEEN 1 AND 9 AND r.job_id IN (SELECT job_id FROM etl_jobs)
)
SELECT a.job_id,
       strptime(regexp_extract(s.delivery, '_([0-9]{8})T[0-9]{6}\.[^.]+$', 1), '%Y%m%d')::DATE AS stamp_date,
       a.rule_id, count(*)::BIGINT AS checks,
       count(*) FILTER (WHERE s.status IN ('Passed', 'On Time'))::BIGINT AS passed,
       count(*) FILTER (WHERE s.status NOT IN ('Passed', 'On Time'))::BIGINT AS failed
FROM assigned a JOIN results s ON s.rule_id = a.rule_id
WHERE s.delivery IS NOT NULL
GROUP BY a.job_id, stamp_date, a.rule_id
