-- Cleaned manifest rows routed to a download task or an immediate failure with its reason.
WITH cleaned AS (
  SELECT row_idx,
         regexp_replace(paperId, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS pid,
         regexp_replace(open_access_pdf_url, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS url
  FROM manifest_rows
  WHERE paperId IS NOT NULL AND open_access_pdf_url IS NOT NULL
)
SELECT
  row_idx,
  CASE WHEN pid = '' THEN '<row-' || row_idx || '>' ELSE pid END AS identifier,
  url,
  CASE WHEN pid = '' OR url = '' OR lower(url) IN ('nan', 'none') THEN 'failed' ELSE 'task' END AS route,
  CASE WHEN pid = '' THEN 'empty paperId'
       WHEN url = '' OR lower(url) IN ('nan', 'none') THEN 'missing/invalid URL' END AS reason
FROM cleaned
