-- Per host: tasks, distinct attempts, tasks with an accepted attempt, error attempts, tasks with a fallback.
WITH a AS (
  SELECT DISTINCT attempt_id, paper_id, url, strategy, status_code,
         coalesce(status_code = 200, false) AND coalesce(left(hex(content), 10) = '255044462D', false) AS accepted,
         CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/]*)', 1)) END AS host
  FROM fetch_attempts
), t AS (
  SELECT host, paper_id, url,
         count(DISTINCT attempt_id) AS attempts,
         bool_or(accepted) AS accepted,
         count(DISTINCT attempt_id) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS errors,
         bool_or(strategy <> 'primary') AS fallback
  FROM a GROUP BY host, paper_id, url
)
SELECT host, count(*) AS tasks, sum(attempts)::BIGINT AS attempts, count(*) FILTER (WHERE accepted) AS accepted_tasks,
       sum(errors)::BIGINT AS error_rows, count(*) FILTER (WHERE fallback) AS fallback_tasks
FROM t GROUP BY host
