-- One summary row of the enrichment: rows, IDs requested, unique and matched, authors, weights, time.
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
), usable AS (
  SELECT seq, record,
         CASE WHEN json_type(record, '$.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paperId') <> ''
                THEN json_extract_string(record, '$.paperId')
              WHEN json_type(record, '$.paper.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paper.paperId') <> ''
                THEN json_extract_string(record, '$.paper.paperId') END AS paperId
  FROM paper_responses
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT'
), cur AS (
  SELECT paperId, arg_max(record, seq) AS record FROM usable WHERE paperId IS NOT NULL GROUP BY paperId
), slots AS (
  SELECT paperId, pos, json_extract(record, '$.authors[' || pos || ']') AS a
  FROM cur, range((CASE WHEN json_type(record, '$.authors') = 'ARRAY' THEN json_array_length(record, '$.authors') ELSE 0 END)::BIGINT) t(pos)
), keyed AS (
  SELECT paperId, pos,
         CASE WHEN json_type(a, '$.authorId') = 'VARCHAR'
                   AND regexp_replace(json_extract_string(a, '$.authorId'), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
                THEN regexp_replace(json_extract_string(a, '$.authorId'), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')
              WHEN json_type(a, '$.author.authorId') = 'VARCHAR'
                   AND regexp_replace(json_extract_string(a, '$.author.authorId'), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
                THEN regexp_replace(json_extract_string(a, '$.author.authorId'), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS author_id
  FROM slots
), authors AS (
  SELECT regexp_replace(json_extract_string(record, '$.authorId'), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS author_id, seq,
         CASE WHEN json_type(record, '$.hIndex') IN ('UBIGINT', 'BIGINT') THEN json_extract(record, '$.hIndex')::BIGINT END AS h
  FROM author_responses
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.authorId') = 'VARCHAR'
), known AS (
  SELECT author_id, arg_max(h, seq) AS h_index FROM authors WHERE author_id <> '' GROUP BY author_id
)
SELECT
  count(*) AS records_in,
  count(*) AS records_out,
  count(*) FILTER (WHERE paperId IS NOT NULL AND regexp_replace(paperId, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '') AS paper_ids_requested,
  count(DISTINCT paperId) FILTER (WHERE paperId IS NOT NULL AND regexp_replace(paperId, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '') AS paper_ids_unique,
  count(*) FILTER (WHERE paperId IN (SELECT paperId FROM cur)) AS rows_matched,
  (SELECT count(DISTINCT author_id) FROM keyed
   WHERE paperId IN (SELECT paperId FROM candidates) AND author_id IS NOT NULL) AS authors_unique,
  MAP {'pages_minus_refs': 0.30::DOUBLE, 'references_count': 0.25::DOUBLE, 'recency_delay_years': 0.20::DOUBLE,
       'cites_per_day': 0.15::DOUBLE, 'mean_author_hindex': 0.10::DOUBLE} AS weights,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS as_of
FROM candidates
