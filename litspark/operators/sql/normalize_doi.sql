-- Raw DOI (externalIds.DOI, else externalIds.doi) of each current record and its bare lower-case form.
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
  SELECT paperId,
         CASE WHEN json_type(record, '$.externalIds.DOI') = 'VARCHAR' AND json_extract_string(record, '$.externalIds.DOI') <> ''
                THEN json_extract_string(record, '$.externalIds.DOI')
              WHEN json_type(record, '$.externalIds.doi') = 'VARCHAR' AND json_extract_string(record, '$.externalIds.doi') <> ''
                THEN json_extract_string(record, '$.externalIds.doi') END AS raw_doi
  FROM cur WHERE json_type(record, '$.externalIds') = 'OBJECT'
), steps AS (
  SELECT paperId, raw_doi,
         lower(regexp_replace(
           regexp_replace(
             regexp_replace(regexp_replace(raw_doi, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(?i)^https?://(dx\.)?doi\.org/', ''),
             '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'),
           '^/+|/+$', '', 'g')) AS d
  FROM raw WHERE raw_doi IS NOT NULL
)
SELECT paperId, raw_doi, CASE WHEN NOT regexp_matches(d, '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]') AND contains(d, '/') THEN d END AS doi
FROM steps
