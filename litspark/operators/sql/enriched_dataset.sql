-- Every candidate row with its paper's fields, recency and author h-indexes, in the 23-column layout.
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
), raw AS (
  SELECT paperId, record,
         CASE WHEN json_type(record, '$.externalIds') = 'OBJECT' THEN
           CASE WHEN json_type(record, '$.externalIds.DOI') = 'VARCHAR' AND json_extract_string(record, '$.externalIds.DOI') <> ''
                  THEN json_extract_string(record, '$.externalIds.DOI')
                WHEN json_type(record, '$.externalIds.doi') = 'VARCHAR' AND json_extract_string(record, '$.externalIds.doi') <> ''
                  THEN json_extract_string(record, '$.externalIds.doi') END END AS raw_doi,
         CASE WHEN json_type(record, '$.openAccessPdf.url') = 'VARCHAR' AND json_extract_string(record, '$.openAccessPdf.url') <> ''
              THEN json_extract_string(record, '$.openAccessPdf.url') END AS url,
         CASE WHEN json_type(record, '$.journal.pages') = 'VARCHAR' AND json_extract_string(record, '$.journal.pages') <> ''
              THEN json_extract_string(record, '$.journal.pages') END AS pages
  FROM cur
), dois AS (
  SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_doi, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(?i)^https?://(dx\.)?doi\.org/', ''), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^/+|/+$', '', 'g')) AS d1,
         lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(nullif(regexp_extract(url, '(?i)https?://(?:dx\.)?doi\.org/([^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+)', 1), ''), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(?i)^https?://(dx\.)?doi\.org/', ''), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '^/+|/+$', '', 'g')) AS d2
  FROM raw
), ext AS (
  SELECT paperId, '{' || string_agg(to_json(k) || ': ' || v, ', ' ORDER BY k COLLATE "binary") || '}' AS external_ids
  FROM (SELECT paperId, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
        FROM (SELECT paperId, json_transform(json_extract(record, '$.externalIds'), '"MAP(VARCHAR, JSON)"') AS m
              FROM cur WHERE json_type(record, '$.externalIds') = 'OBJECT'))
  GROUP BY paperId
), paper_fields AS (
  SELECT d.paperId,
         CASE WHEN json_type(record, '$.abstract') = 'VARCHAR' AND json_extract_string(record, '$.abstract') <> ''
              THEN json_extract_string(record, '$.abstract') END AS abstract,
         e.external_ids,
         coalesce(CASE WHEN d1 IS NOT NULL AND NOT regexp_matches(d1, '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]') AND contains(d1, '/') THEN d1 END,
                  CASE WHEN d2 IS NOT NULL AND NOT regexp_matches(d2, '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]') AND contains(d2, '/') THEN d2 END) AS doi,
         CASE WHEN json_type(record, '$.isOpenAccess') = 'BOOLEAN' THEN json_extract(record, '$.isOpenAccess')::BOOLEAN END AS is_open_access,
         url AS open_access_pdf_url,
         pages AS journal_pages_range,
         CASE WHEN regexp_matches(pages, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$')
                   AND TRY_CAST(regexp_extract(pages, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$', 2) AS BIGINT)
                       >= TRY_CAST(regexp_extract(pages, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$', 1) AS BIGINT)
              THEN TRY_CAST(regexp_extract(pages, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$', 2) AS BIGINT)
                   - TRY_CAST(regexp_extract(pages, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$', 1) AS BIGINT) + 1 END AS pages_total,
         CASE WHEN json_type(record, '$.referenceCount') IN ('UBIGINT', 'BIGINT') THEN json_extract(record, '$.referenceCount')::BIGINT END AS references_count,
         CASE WHEN json_type(record, '$.citationCount') IN ('UBIGINT', 'BIGINT') THEN json_extract(record, '$.citationCount')::BIGINT END AS citation_count
  FROM dois d LEFT JOIN ext e USING (paperId)
), a_usable AS (
  SELECT seq, record,
         CASE WHEN json_type(record, '$.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paperId') <> ''
                THEN json_extract_string(record, '$.paperId')
              WHEN json_type(record, '$.paper.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paper.paperId') <> ''
                THEN json_extract_string(record, '$.paper.paperId') END AS paperId
  FROM paper_responses
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT'
), a_cur AS (
  SELECT paperId, arg_max(record, seq) AS record FROM a_usable WHERE paperId IS NOT NULL GROUP BY paperId
), slots AS (
  SELECT paperId, pos, json_extract(record, '$.authors[' || pos || ']') AS a
  FROM a_cur, range((CASE WHEN json_type(record, '$.authors') = 'ARRAY' THEN json_array_length(record, '$.authors') ELSE 0 END)::BIGINT) t(pos)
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
, kept AS (
  SELECT k.paperId, k.pos, a.h_index FROM keyed k JOIN known a USING (author_id) WHERE a.h_index IS NOT NULL
), hindex AS (
  SELECT paperId, string_agg(h_index::VARCHAR, '; ' ORDER BY pos) AS authors_hindex_list, avg(h_index) AS mean_author_hindex
  FROM kept GROUP BY paperId
), recency AS (
  SELECT paper_id AS paperId,
         (CASE WHEN any_value(citing_year) IS NULL THEN max(cited_year)
               ELSE coalesce(max(cited_year) FILTER (WHERE not_later), any_value(citing_year)) END)::INT AS max_cited_year
  FROM joined WHERE paper_id IN (SELECT paperId FROM cur) GROUP BY paper_id
), dataset AS (
  SELECT c.mode, c.paperId, c.title, c.publication_date, c.year, c.publication_types, c.fields_of_study,
         c.influential_citation_count, f.citation_count, f.abstract, f.external_ids, f.doi, f.is_open_access,
         f.open_access_pdf_url, f.journal_pages_range, f.pages_total, NULL::BIGINT AS references_pages, f.references_count,
         r.max_cited_year AS _max_cited_year, h.authors_hindex_list, h.mean_author_hindex, c._prov_csv_row, c._mode_display
  FROM candidates c
  LEFT JOIN paper_fields f USING (paperId)
  LEFT JOIN recency r ON f.paperId IS NOT NULL AND r.paperId = c.paperId
  LEFT JOIN hindex h ON f.paperId IS NOT NULL AND h.paperId = c.paperId
)
SELECT * FROM dataset
