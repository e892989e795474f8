-- Distinct TEI paths ending in .xml (any case) with the byte size of their content.
SELECT path, any_value(octet_length(content))::BIGINT AS size
FROM tei_files
WHERE lower(path) LIKE '%.xml'
GROUP BY path
