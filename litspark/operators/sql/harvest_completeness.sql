-- Per run: the hit total reported on its first 200 page against the hits archived, and whether it is complete.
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
, totals AS (
  SELECT run_id, arg_min(CASE WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT') THEN json_extract(body, '$.total')::BIGINT END, page_no) AS reported_total
  FROM latest WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  GROUP BY run_id
)
SELECT r.run_id, r.spec_id, s.mode, t.reported_total, coalesce(h.n, 0)::BIGINT AS hits_retrieved,
       t.reported_total - coalesce(h.n, 0)::BIGINT AS missing,
       r.finished AND r.error_status IS NULL AND coalesce(t.reported_total - coalesce(h.n, 0) <= 0, false) AS complete
FROM runs r LEFT JOIN hits h USING (run_id) LEFT JOIN search_specs s USING (spec_id) LEFT JOIN totals t USING (run_id)
