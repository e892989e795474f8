-- Per run: captures, distinct pages, gaps below the highest page, final page, error pages, time span.
SELECT
  run_id,
  count(*) AS captures,
  count(DISTINCT page_no) AS distinct_pages,
  count(*) - count(DISTINCT page_no) AS repeated_captures,
  greatest(max(page_no) + 1 - count(DISTINCT page_no) FILTER (WHERE page_no >= 0), 0)::BIGINT AS missing_pages,
  coalesce(bool_or(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND (json_type(body, '$.token') IS NULL OR json_type(body, '$.token') = 'NULL')), false) AS has_final_page,
  count(DISTINCT page_no) FILTER (WHERE http_status <> 200) AS error_pages,
  min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at
FROM search_pages
GROUP BY run_id
