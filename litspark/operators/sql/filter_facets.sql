-- Hits from 2020 to 2026 that list the field Computer Science and the type Review (items stripped).
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM search_pages) WHERE rn = 1
), ok AS (
  SELECT run_id, page_no, body FROM latest
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), h AS (
  SELECT run_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS hit,
         CASE WHEN json_type(body, '$.token') = 'VARCHAR' THEN json_extract_string(body, '$.token') END AS token
  FROM ok, range(json_array_length(body, '$.data')::BIGINT) t(pos)
), raw AS (
  SELECT run_id, page_no, pos::INT AS pos,
         json_extract_string(hit, '$.paperId') AS paperId,
         json_extract_string(hit, '$.title') AS title,
         json_extract_string(hit, '$.publicationDate') AS publicationDate,
         CASE WHEN json_type(hit, '$.publicationTypes') = 'ARRAY' THEN json_extract_string(hit, '$.publicationTypes[*]') END AS publicationTypes,
         CASE WHEN json_type(hit, '$.fieldsOfStudy') = 'ARRAY' THEN json_extract_string(hit, '$.fieldsOfStudy[*]') END AS fieldsOfStudy,
         CASE WHEN json_type(hit, '$.influentialCitationCount') IN ('UBIGINT', 'BIGINT')
              THEN json_extract(hit, '$.influentialCitationCount')::BIGINT END AS influentialCitationCount,
         token
  FROM h
)
, y AS (
  SELECT run_id, page_no, pos, paperId, fieldsOfStudy, publicationTypes,
         CASE WHEN regexp_matches(publicationDate, '^[0-9]{4}') THEN substr(publicationDate, 1, 4)::INT END AS year
  FROM raw
)
SELECT run_id, page_no, pos, paperId, year
FROM y
WHERE year BETWEEN 2020 AND 2026
  AND list_contains(list_transform(fieldsOfStudy, lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'Computer Science')
  AND list_contains(list_transform(publicationTypes, lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'Review')
