-- Base file name of every download task: the stripped title with each non-alphanumeric character as '_', else the ID.
WITH cleaned AS (
  SELECT row_idx, title,
         regexp_replace(paperId, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS pid,
         regexp_replace(open_access_pdf_url, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS url
  FROM manifest_rows
  WHERE paperId IS NOT NULL AND open_access_pdf_url IS NOT NULL
), tasks AS (
  SELECT row_idx, pid, regexp_replace(coalesce(title, ''), '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t
  FROM cleaned
  WHERE pid <> '' AND url <> '' AND lower(url) NOT IN ('nan', 'none')
)
SELECT row_idx, pid AS paperId,
       CASE WHEN t <> '' THEN regexp_replace(t, '[^\p{L}\p{N}]', '_', 'g') ELSE pid END || '.pdf' AS base_name
FROM tasks
