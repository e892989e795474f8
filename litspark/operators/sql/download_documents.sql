-- One outcome per cleaned manifest row: skipped, stored (earliest accepted attempt) or failed with a reason.
WITH cleaned AS (
  SELECT row_idx, title,
         regexp_replace(paperId, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS pid,
         regexp_replace(open_access_pdf_url, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS url
  FROM manifest_rows
  WHERE paperId IS NOT NULL AND open_access_pdf_url IS NOT NULL
), tasks AS (
  SELECT row_idx, pid, url, regexp_replace(coalesce(title, ''), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t
  FROM cleaned
  WHERE pid <> '' AND url <> '' AND lower(url) NOT IN ('nan', 'none')
), named AS (
  SELECT row_idx, pid, CASE WHEN t <> '' THEN regexp_replace(t, '[^\p{L}\p{N}]', '_', 'g') ELSE pid END || '.pdf' AS base_name
  FROM tasks
), firsts AS (
  SELECT base_name, arg_min(pid, row_idx) AS first_pid FROM named GROUP BY base_name
), renamed AS (
  SELECT n.row_idx, n.pid,
         CASE WHEN n.pid = f.first_pid THEN n.base_name ELSE left(n.base_name, length(n.base_name) - 4) || '_' || n.pid || '.pdf' END AS file_name
  FROM named n JOIN firsts f USING (base_name)
), routed AS (
  SELECT row_idx, pid, url,
         CASE WHEN pid = '' THEN '<row-' || row_idx || '>' ELSE pid END AS identifier,
         CASE WHEN pid = '' THEN 'empty paperId'
              WHEN url = '' OR lower(url) IN ('nan', 'none') THEN 'missing/invalid URL' END AS reason
  FROM cleaned
), att AS (
  SELECT DISTINCT attempt_id, paper_id, url, strategy, attempt, requested_at,
         coalesce(status_code = 200, false) AND coalesce(left(hex(content), 10) = '255044462D', false) AS accepted,
         octet_length(content) AS len
  FROM fetch_attempts
), summ AS (
  SELECT paper_id, url, count(DISTINCT attempt_id) AS n,
         arg_min({'strategy': strategy, 'attempt': attempt, 'small': len < 1024, 'id': attempt_id}, (requested_at, attempt_id))
           FILTER (WHERE accepted) AS chosen
  FROM att GROUP BY paper_id, url
), outcomes AS (
  SELECT r.row_idx, r.pid AS paperId, t.url, r.file_name,
         CASE WHEN r.file_name IN (SELECT file_name FROM stored_pdfs WHERE size > 0) THEN 'skipped'
              WHEN s.chosen IS NOT NULL THEN 'stored' ELSE 'failed' END AS outcome,
         s.chosen, coalesce(s.n, 0) AS n
  FROM renamed r JOIN tasks t USING (row_idx)
  LEFT JOIN summ s ON s.paper_id = r.pid AND s.url = t.url
), documents AS (
  SELECT row_idx, paperId, url, file_name, outcome,
         CASE WHEN outcome = 'failed' THEN 'download failed (all retries) for ' || url END AS reason,
         CASE WHEN outcome = 'stored' THEN chosen.strategy END AS strategy,
         CASE WHEN outcome = 'stored' THEN chosen.attempt END::INT AS attempt,
         CASE WHEN outcome = 'skipped' THEN 0 ELSE n END::INT AS attempts,
         CASE WHEN outcome = 'stored' THEN chosen.small END AS small_pdf
  FROM outcomes
  UNION ALL
  SELECT row_idx, identifier, url, NULL, 'failed', reason, NULL, NULL, 0, NULL
  FROM routed WHERE reason IS NOT NULL
)
SELECT * FROM documents
