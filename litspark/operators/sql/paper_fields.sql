-- Typed enrichment fields of each current paper record; values of the wrong JSON type are NULL.
WITH usable AS (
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
)
SELECT * FROM paper_fields
