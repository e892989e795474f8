-- Current paper record per key (paperId, else paper.paperId, non-empty strings): highest seq among JSON objects.
WITH usable AS (
  SELECT seq, fetched_at, record,
         CASE WHEN json_type(record, '$.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paperId') <> ''
                THEN json_extract_string(record, '$.paperId')
              WHEN json_type(record, '$.paper.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paper.paperId') <> ''
                THEN json_extract_string(record, '$.paper.paperId') END AS paperId
  FROM paper_responses
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT'
)
SELECT paperId, max(seq) AS seq, arg_max(fetched_at, seq) AS fetched_at, arg_max(record, seq) AS record
FROM usable WHERE paperId IS NOT NULL
GROUP BY paperId
