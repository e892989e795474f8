-- Current author record per stripped authorId: highest seq among JSON objects with a non-blank string ID.
WITH usable AS (
  SELECT
    regexp_replace(json_extract_string(record, '$.authorId'),
                   '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS author_id,
    seq,
    json_extract_string(record, '$.name') AS name,
    CASE WHEN json_type(record, '$.hIndex') IN ('UBIGINT', 'BIGINT') THEN json_extract(record, '$.hIndex')::BIGINT END AS h_index
  FROM author_responses
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT'
    AND json_type(record, '$.authorId') = 'VARCHAR'
)
SELECT author_id, max(seq) AS seq, arg_max(name, seq) AS name, arg_max(h_index, seq) AS h_index
FROM usable WHERE author_id <> ''
GROUP BY author_id
