-- File names without collisions: later papers with a taken name get their ID appended; same-paper repeats are duplicates.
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
)
SELECT row_idx, pid AS paperId, file_name,
       row_idx <> min(row_idx) OVER (PARTITION BY file_name, pid) AS duplicate
FROM renamed
