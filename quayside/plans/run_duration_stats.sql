-- Per job: runs by outcome and whole-second durations of finished runs (lower median).
WITH e AS (SELECT DISTINCT job_run_id, execution_run_id, job_name, file_name, status, event_time FROM run_events),
r AS (
  SELECT job_run_id,
         coalesce(min(job_name) FILTER (WHERE status = 'Started'), min(job_name)) AS job_name,
         min(event_time) FILTER (WHERE status = 'Started') AS s,
         min(event_time) FILTER (WHERE status IN ('Completed', 'Failed')) AS c,
         bool_or(status = 'Completed') AS completed, bool_or(status = 'Failed') AS failed
  FROM e GROUP BY job_run_id
), d AS (
  SELECT *, CASE WHEN s IS NOT NULL AND c IS NOT NULL THEN trunc(epoch_us(c - s) / 1000000.0)::BIGINT END AS secs FROM r
)
SELECT job_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE completed)::BIGINT AS completed,
       count(*) FILTER (WHERE failed)::BIGINT AS failed,
       count(*) FILTER (WHERE NOT completed AND NOT failed)::BIGINT AS unfinished,
       min(secs) AS min_seconds, max(secs) AS max_seconds,
       quantile_disc(secs, 0.5)::BIGINT AS median_seconds
FROM d GROUP BY job_name
