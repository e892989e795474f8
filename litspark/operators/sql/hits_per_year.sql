-- Hits and distinct papers per (mode, year) of the flat hit table.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM search_pages) WHERE rn = 1
), ok AS (
  SELECT s.mode, l.body
  FROM latest l JOIN search_specs s USING (spec_id)
  WHERE l.http_status = 200 AND json_valid(l.body) AND json_type(l.body) = 'OBJECT' AND json_type(l.body, '$.data') = 'ARRAY'
), h AS (
  SELECT mode, json_extract(body, '$.data[' || pos || ']') AS hit
  FROM ok, range(json_array_length(body, '$.data')::BIGINT) t(pos)
), y AS (
  SELECT mode, json_extract_string(hit, '$.paperId') AS paperId,
         CASE WHEN regexp_matches(json_extract_string(hit, '$.publicationDate'), '^[0-9]{4}')
              THEN substr(json_extract_string(hit, '$.publicationDate'), 1, 4)::INT END AS year
  FROM h
)
SELECT mode, year, count(*) AS hits, count(DISTINCT paperId) AS papers
FROM y GROUP BY mode, year
