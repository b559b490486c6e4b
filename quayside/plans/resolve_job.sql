-- Each requested job name matched exactly against the job table.
WITH n AS (SELECT DISTINCT job_name FROM batch_requests),
m AS (SELECT job_name, count(*) AS c, min(job_id) AS id FROM etl_jobs GROUP BY job_name)
SELECT n.job_name,
       CASE WHEN coalesce(m.c, 0) = 1 THEN m.id END AS job_id,
       CASE WHEN coalesce(m.c, 0) = 1 THEN 'Resolved' WHEN coalesce(m.c, 0) = 0 THEN 'Unknown' ELSE 'Ambiguous' END AS status,
       coalesce(m.c, 0)::BIGINT AS match_count
FROM n LEFT JOIN m ON n.job_name = m.job_name
