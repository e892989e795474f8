-- Each cited year of a candidate paper with the paper's citing year, flagged when not later.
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
), lists AS (
  SELECT *,
    CASE WHEN json_type(hit, '$.publicationTypes') = 'ARRAY' THEN json_extract_string(hit, '$.publicationTypes[*]') END AS types,
    CASE WHEN json_type(hit, '$.fieldsOfStudy') = 'ARRAY' THEN json_extract_string(hit, '$.fieldsOfStudy[*]') END AS fields
  FROM h
), canon AS (
  SELECT *,
    nullif(array_to_string(list_transform(list_sort(list_transform(list_distinct(list_filter(
      list_transform(types, lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')), lambda x: x IS NOT NULL AND x <> '')),
      lambda x: {'k': lower(x), 'v': x})), lambda s: s.v), '; '), '') AS publication_types,
    nullif(array_to_string(list_transform(list_sort(list_transform(list_distinct(list_filter(
      list_transform(fields, lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')), lambda x: x IS NOT NULL AND x <> '')),
      lambda x: {'k': lower(x), 'v': x})), lambda s: s.v), '; '), '') AS fields_of_study
  FROM lists
), candidates AS (
  SELECT
    row_number() OVER (ORDER BY CASE mode WHEN 'PRECISE' THEN 1 WHEN 'BROAD' THEN 2 ELSE 3 END, spec_id, page_no, run_id, pos) AS _prov_csv_row,
    mode,
    json_extract_string(hit, '$.paperId') AS paperId,
    json_extract_string(hit, '$.title') AS title,
    json_extract_string(hit, '$.publicationDate') AS publication_date,
    CASE WHEN regexp_matches(json_extract_string(hit, '$.publicationDate'), '^[0-9]{4}')
         THEN substr(json_extract_string(hit, '$.publicationDate'), 1, 4)::INT END AS year,
    publication_types,
    fields_of_study,
    CASE WHEN json_type(hit, '$.influentialCitationCount') IN ('UBIGINT', 'BIGINT')
         THEN json_extract(hit, '$.influentialCitationCount')::BIGINT END AS influential_citation_count,
    mode AS _mode_display
  FROM canon
), cur_refs AS (
  SELECT paper_id, arg_max(body, seq) AS body
  FROM reference_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  GROUP BY paper_id
), src AS (
  SELECT paper_id,
         CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data')
              ELSE json_extract(body, '$.references') END AS items
  FROM cur_refs
), edges AS (
  SELECT paper_id, pos, json_extract(items, '$[' || pos || ']') AS item
  FROM src, range((CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END)::BIGINT) t(pos)
), typed AS (
  SELECT paper_id, pos,
         CASE WHEN json_type(item, '$.citedPaper.year') IS NOT NULL AND json_type(item, '$.citedPaper.year') <> 'NULL'
              THEN json_extract(item, '$.citedPaper.year') ELSE json_extract(item, '$.year') END AS y
  FROM edges
), ref_years AS (
  SELECT paper_id, pos::INT AS pos, y::INT AS cited_year FROM typed WHERE json_type(y) IN ('UBIGINT', 'BIGINT')
), first_years AS (
  SELECT paperId, arg_min(year, _prov_csv_row) AS citing_year FROM candidates WHERE paperId IS NOT NULL GROUP BY paperId
), joined AS (
  SELECT r.paper_id, r.pos, r.cited_year, f.citing_year, r.cited_year <= f.citing_year AS not_later
  FROM ref_years r JOIN first_years f ON r.paper_id = f.paperId
)
SELECT * FROM joined
