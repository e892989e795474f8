-- Per unfinished run: last 200 page with a token, the page to resume from, that token, and the last error status.
WITH p AS (
  SELECT *, http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AS obj,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.token') = 'VARCHAR'
              THEN json_extract_string(body, '$.token') END AS tok
  FROM search_pages
), runs AS (
  SELECT run_id, any_value(spec_id) AS spec_id,
         bool_or(obj AND tok IS NULL) AS finished,
         max(page_no) FILTER (WHERE tok IS NOT NULL) AS last_good_page,
         arg_max(tok, (page_no, fetched_at, page_id)) FILTER (WHERE tok IS NOT NULL) AS token,
         arg_max(http_status, (page_no, fetched_at, page_id)) FILTER (WHERE http_status <> 200) AS error_status
  FROM p GROUP BY run_id
)
SELECT r.run_id, r.spec_id, s.mode, r.last_good_page::INT AS last_good_page,
       coalesce(r.last_good_page + 1, 0)::INT AS next_page_no, r.token, r.error_status::INT AS error_status
FROM runs r LEFT JOIN search_specs s USING (spec_id)
WHERE NOT r.finished
