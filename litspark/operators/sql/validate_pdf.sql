-- Per distinct attempt: plausible PDF (content type or magic bytes), accepted (200 and magic bytes), small.
SELECT
  attempt_id,
  bool_or(coalesce(contains(lower(content_type), 'pdf'), false) OR coalesce(left(hex(content), 10) = '255044462D', false)) AS probe_ok,
  bool_or(coalesce(status_code = 200, false) AND coalesce(left(hex(content), 10) = '255044462D', false)) AS accepted,
  bool_or(coalesce(status_code = 200, false) AND coalesce(left(hex(content), 10) = '255044462D', false)
          AND octet_length(content) < 1024) AS small
FROM fetch_attempts
GROUP BY attempt_id
