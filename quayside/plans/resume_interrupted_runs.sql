-- Per job and delivery, the latest started run when it never completed or failed.
WITH e AS (SELECT DISTINCT job_run_id, execution_run_id, job_name, file_name, status, event_time FROM run_events),
r AS (
  SELECT job_run_id,
         arg_min(job_name, event_time) FILTER (WHERE status = 'Started') AS job_name,
         arg_min(file_name, event_time) FILTER (WHERE status = 'Started') AS file_name,
         min(event_time) FILTER (WHERE status = 'Started') AS started,
         bool_or(status IN ('Completed', 'Failed')) AS fin
  FROM e GROUP BY job_run_id
), l AS (
  SELECT *, row_number() OVER (PARTITION BY job_name, file_name ORDER BY started DESC, job_run_id DESC) AS rn
  FROM r WHERE started IS NOT NULL
)
SELECT job_name, file_name, job_run_id, started AS started_time FROM l WHERE rn = 1 AND NOT fin
