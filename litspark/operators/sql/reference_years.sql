-- Cited-year edges of each paper's current 200 reference lookup; JSON integers only.
WITH cur AS (
  SELECT paper_id, arg_max(body, seq) AS body
  FROM reference_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  GROUP BY paper_id
), src AS (
  SELECT paper_id,
         CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data')
              ELSE json_extract(body, '$.references') END AS items
  FROM cur
), edges AS (
  SELECT paper_id, pos, json_extract(items, '$[' || pos || ']') AS item
  FROM src, range((CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END)::BIGINT) t(pos)
), typed AS (
  SELECT paper_id, pos,
         CASE WHEN json_type(item, '$.citedPaper.year') IS NOT NULL AND json_type(item, '$.citedPaper.year') <> 'NULL'
              THEN json_extract(item, '$.citedPaper.year') ELSE json_extract(item, '$.year') END AS y
  FROM edges
)
SELECT paper_id, pos::INT AS pos, y::INT AS cited_year
FROM typed WHERE json_type(y) IN ('UBIGINT', 'BIGINT')
