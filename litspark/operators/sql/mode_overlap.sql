-- Per paper: found by BROAD, by PRECISE, number of hits and distinct runs, over the flat hit table.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM search_pages) WHERE rn = 1
), ok AS (
  SELECT l.run_id, s.mode, l.body
  FROM latest l JOIN search_specs s USING (spec_id)
  WHERE l.http_status = 200 AND json_valid(l.body) AND json_type(l.body) = 'OBJECT' AND json_type(l.body, '$.data') = 'ARRAY'
), h AS (
  SELECT run_id, mode, json_extract_string(json_extract(body, '$.data[' || pos || ']'), '$.paperId') AS paperId
  FROM ok, range(json_array_length(body, '$.data')::BIGINT) t(pos)
)
SELECT paperId, bool_or(mode = 'BROAD') AS in_broad, bool_or(mode = 'PRECISE') AS in_precise,
       count(*) AS hits, count(DISTINCT run_id) AS runs
FROM h WHERE paperId IS NOT NULL
GROUP BY paperId
