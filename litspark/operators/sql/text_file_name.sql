-- Output text name of each TEI path: the last segment without its TEI/XML ending (else its last extension), plus .txt.
WITH p AS (
  SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM tei_files WHERE lower(path) LIKE '%.xml'
)
SELECT path,
       CASE WHEN lower(name) LIKE '%.grobid.tei.xml' THEN left(name, length(name) - 15)
            WHEN lower(name) LIKE '%.tei.xml' THEN left(name, length(name) - 8)
            WHEN lower(name) LIKE '%.xml' THEN left(name, length(name) - 4)
            ELSE regexp_replace(name, '\.[^.]*$', '') END || '.txt' AS file_name
FROM p
