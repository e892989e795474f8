-- Per paper: h-indexes of its kept author slots joined with '; ' in slot order, and their mean.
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
, kept AS (
  SELECT k.paperId, k.pos, a.h_index FROM keyed k JOIN known a USING (author_id) WHERE a.h_index IS NOT NULL
)
SELECT paperId, string_agg(h_index::VARCHAR, '; ' ORDER BY pos) AS authors_hindex_list, avg(h_index) AS mean_author_hindex
FROM kept GROUP BY paperId
