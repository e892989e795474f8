-- One row per hit of each unique 200 page with a data array, in service order, lists joined with '; '.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM search_pages) WHERE rn = 1
), ok AS (
  SELECT l.run_id, l.spec_id, s.mode, l.page_no, l.body
  FROM latest l JOIN search_specs s USING (spec_id)
  WHERE l.http_status = 200 AND json_valid(l.body) AND json_type(l.body) = 'OBJECT' AND json_type(l.body, '$.data') = 'ARRAY'
), h AS (
  SELECT run_id, spec_id, mode, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS hit
  FROM ok, range(json_array_length(body, '$.data')::BIGINT) t(pos)
)
SELECT
  run_id, spec_id, mode, page_no, pos::INT AS pos,
  json_extract_string(hit, '$.paperId') AS paperId,
  json_extract_string(hit, '$.title') AS title,
  json_extract_string(hit, '$.publicationDate') AS publicationDate,
  CASE WHEN regexp_matches(json_extract_string(hit, '$.publicationDate'), '^[0-9]{4}')
       THEN substr(json_extract_string(hit, '$.publicationDate'), 1, 4)::INT END AS year,
  CASE WHEN json_type(hit, '$.publicationTypes') = 'ARRAY'
       THEN array_to_string(json_extract_string(hit, '$.publicationTypes[*]'), '; ') END AS publicationTypes,
  CASE WHEN json_type(hit, '$.fieldsOfStudy') = 'ARRAY'
       THEN array_to_string(json_extract_string(hit, '$.fieldsOfStudy[*]'), '; ') END AS fieldsOfStudy,
  CASE WHEN json_type(hit, '$.influentialCitationCount') IN ('UBIGINT', 'BIGINT')
       THEN json_extract(hit, '$.influentialCitationCount')::BIGINT END AS influentialCitationCount
FROM h
