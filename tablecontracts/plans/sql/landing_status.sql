-- One status row per file named in the landing manifest or the raw lines.
WITH a AS (
  SELECT file_name, count(*) AS announcements, min(landed_at) AS first_landed_at,
         max(byte_count) AS byte_count, max(expected_bytes) AS expected_bytes
  FROM landed_files GROUP BY file_name),
h AS (
  SELECT file_name, count(*) AS line_count, sum(octet_length(encode(line)) + 1) AS bytes_in_lines
  FROM provider_lines GROUP BY file_name)
SELECT coalesce(a.file_name, h.file_name) AS file_name, coalesce(a.announcements, 0) AS announcements,
       a.first_landed_at, a.byte_count, a.expected_bytes, coalesce(h.line_count, 0) AS line_count,
       coalesce(h.bytes_in_lines, 0) AS bytes_in_lines,
       CASE WHEN a.file_name IS NULL THEN 'unannounced'
            WHEN a.expected_bytes IS NULL THEN 'unverified'
            WHEN a.byte_count = a.expected_bytes THEN 'complete'
            WHEN a.byte_count < a.expected_bytes THEN 'incomplete'
            ELSE 'oversize' END AS status
FROM a FULL JOIN h ON a.file_name = h.file_name
