-- Each current record's non-empty external identifier object as JSON with sorted keys and ', ' / ': ' separators.
WITH usable AS (
  SELECT seq, record,
         CASE WHEN json_type(record, '$.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paperId') <> ''
                THEN json_extract_string(record, '$.paperId')
              WHEN json_type(record, '$.paper.paperId') = 'VARCHAR' AND json_extract_string(record, '$.paper.paperId') <> ''
                THEN json_extract_string(record, '$.paper.paperId') END AS paperId
  FROM paper_responses
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT'
), cur AS (
  SELECT paperId, json_extract(arg_max(record, seq), '$.externalIds') AS ext FROM usable WHERE paperId IS NOT NULL GROUP BY paperId
), maps AS (
  SELECT paperId, json_transform(ext, '"MAP(VARCHAR, JSON)"') AS m FROM cur WHERE json_type(ext) = 'OBJECT'
), entries AS (
  SELECT paperId, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v FROM maps
), rendered AS (
  SELECT paperId, k, to_json(k) || ': ' || v AS e FROM entries
)
SELECT paperId, '{' || string_agg(e, ', ' ORDER BY k COLLATE "binary") || '}' AS external_ids
FROM rendered GROUP BY paperId
