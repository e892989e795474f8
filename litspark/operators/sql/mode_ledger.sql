-- Run ledgers summed per mode (BROAD first), stamped with 2026-07-01 UTC.
WITH runs AS (
  SELECT run_id, any_value(spec_id) AS spec_id, count(DISTINCT page_no) AS pages,
         count(*) FILTER (WHERE http_status <> 200) > 0 AS failed
  FROM search_pages GROUP BY run_id
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM search_pages) WHERE rn = 1
), hits AS (
  SELECT l.run_id, sum(json_array_length(l.body, '$.data')) AS n
  FROM latest l JOIN search_specs s USING (spec_id)
  WHERE l.http_status = 200 AND json_valid(l.body) AND json_type(l.body) = 'OBJECT' AND json_type(l.body, '$.data') = 'ARRAY'
  GROUP BY l.run_id
)
SELECT s.mode, CASE s.mode WHEN 'BROAD' THEN 1 WHEN 'PRECISE' THEN 2 END::INT AS mode_order,
       count(*) AS runs, count(*) FILTER (WHERE r.failed) AS failed_runs, sum(r.pages)::BIGINT AS pages,
       sum(coalesce(h.n, 0))::BIGINT AS hits_retrieved, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS as_of
FROM runs r JOIN search_specs s USING (spec_id) LEFT JOIN hits h USING (run_id)
GROUP BY s.mode
