-- DOI of the first resolver link in each current record's open-access PDF URL, normalised.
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
), urls AS (
  SELECT paperId, json_extract_string(record, '$.openAccessPdf.url') AS url
  FROM cur WHERE json_type(record, '$.openAccessPdf.url') = 'VARCHAR' AND json_extract_string(record, '$.openAccessPdf.url') <> ''
), runs AS (
  SELECT paperId, url, nullif(regexp_extract(url, '(?i)https?://(?:dx\.)?doi\.org/([^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+)', 1), '') AS r
  FROM urls
), steps AS (
  SELECT paperId, url,
         lower(regexp_replace(
           regexp_replace(
             regexp_replace(regexp_replace(r, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(?i)^https?://(dx\.)?doi\.org/', ''),
             '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'),
           '^/+|/+$', '', 'g')) AS d
  FROM runs
)
SELECT paperId, url, CASE WHEN d IS NOT NULL AND NOT regexp_matches(d, '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]') AND contains(d, '/') THEN d END AS doi
FROM steps
