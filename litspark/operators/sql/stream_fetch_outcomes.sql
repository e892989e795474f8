-- Per task (paper_id, url) of the whole fetch log: distinct attempts, whether one was accepted, the earliest accepted attempt, the last request time.
WITH att AS (
  SELECT DISTINCT attempt_id, paper_id, url, requested_at,
         coalesce(status_code = 200, false) AND coalesce(left(hex(content), 10) = '255044462D', false) AS accepted
  FROM fetch_attempts
)
SELECT paper_id, url, count(DISTINCT attempt_id) AS attempts, bool_or(accepted) AS accepted,
       arg_min(attempt_id, (requested_at, attempt_id)) FILTER (WHERE accepted) AS accepted_attempt_id,
       max(requested_at) AS last_requested_at
FROM att GROUP BY paper_id, url
