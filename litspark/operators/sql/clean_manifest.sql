-- Manifest rows with both an ID and a URL, ID and URL stripped of white space.
SELECT row_idx,
       regexp_replace(paperId, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS paperId,
       regexp_replace(open_access_pdf_url, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS url,
       title
FROM manifest_rows
WHERE paperId IS NOT NULL AND open_access_pdf_url IS NOT NULL
