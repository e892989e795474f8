-- Journal page range of each current record and its page count (b - a + 1 when b >= a).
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
), pages AS (
  SELECT paperId, json_extract_string(record, '$.journal.pages') AS p
  FROM cur WHERE json_type(record, '$.journal.pages') = 'VARCHAR' AND json_extract_string(record, '$.journal.pages') <> ''
), parts AS (
  SELECT paperId, p,
         regexp_matches(p, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$') AS ok,
         TRY_CAST(regexp_extract(p, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(p, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*-[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([0-9]+)[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*$', 2) AS BIGINT) AS b
  FROM pages
)
SELECT paperId, p AS journal_pages_range, CASE WHEN ok AND b >= a THEN b - a + 1 END AS pages_total
FROM parts
