-- Per run: its spec, distinct pages, last error status, hits of its unique 200 pages, completion.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM search_pages) WHERE rn = 1
), runs AS (
  SELECT
    run_id,
    any_value(spec_id) AS spec_id,
    count(DISTINCT page_no) AS pages,
    arg_max(http_status, (page_no, fetched_at, page_id)) FILTER (WHERE http_status <> 200) AS error_status,
    coalesce(bool_or(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND (json_type(body, '$.token') IS NULL OR json_type(body, '$.token') = 'NULL')), false) AS finished
  FROM search_pages GROUP BY run_id
), hits AS (
  SELECT l.run_id, sum(json_array_length(l.body, '$.data')) AS n
  FROM latest l JOIN search_specs s USING (spec_id)
  WHERE l.http_status = 200 AND json_valid(l.body) AND json_type(l.body) = 'OBJECT' AND json_type(l.body, '$.data') = 'ARRAY'
  GROUP BY l.run_id
)
SELECT
  r.run_id, r.spec_id, s.mode, s.query, s.year AS year_range, r.pages::BIGINT AS pages,
  r.error_status::INT AS error_status, coalesce(h.n, 0)::BIGINT AS hits_retrieved,
  (r.finished AND r.error_status IS NULL) AS completed, NULL::BIGINT AS hits_reported
FROM runs r LEFT JOIN hits h USING (run_id) LEFT JOIN search_specs s USING (spec_id)
