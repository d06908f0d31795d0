-- Per year, every month up to the latest release announced: missing, incomplete,
-- landed before an earlier month's release, or ok; malformed labels listed apart.
WITH p AS (
  SELECT release, file_name, landed_at,
         CASE WHEN expected_bytes IS NULL OR byte_count = expected_bytes THEN file_name END AS complete_file,
         CASE WHEN regexp_full_match(release, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(substr(release, 1, 4) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(release, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(substr(release, 6, 2) AS INTEGER) END AS month
  FROM landed_files),
r AS (
  SELECT year, month, release, count(*) AS announcements, count(DISTINCT file_name) AS files,
         count(DISTINCT complete_file) AS complete_files, min(landed_at) AS first_landed_at
  FROM p GROUP BY year, month, release),
g AS (
  SELECT year, CAST(unnest(range(1, max(month) + 1)) AS INTEGER) AS month
  FROM r WHERE year IS NOT NULL GROUP BY year),
j AS (
  SELECT g.year, g.month, coalesce(r.announcements, 0) AS announcements,
         coalesce(r.files, 0) AS files, coalesce(r.complete_files, 0) AS complete_files,
         r.first_landed_at,
         max(r.first_landed_at) OVER (PARTITION BY g.year ORDER BY g.month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS latest_earlier_landing
  FROM g LEFT JOIN r ON g.year = r.year AND g.month = r.month)
SELECT year, month, printf('%04d-%02d', year, month) AS release, announcements, files,
       complete_files, first_landed_at, latest_earlier_landing,
       CASE WHEN announcements = 0 THEN 'missing'
            WHEN complete_files = 0 THEN 'incomplete'
            WHEN first_landed_at < latest_earlier_landing THEN 'out_of_order'
            ELSE 'ok' END AS status
FROM j
UNION ALL
SELECT NULL, NULL, release, announcements, files, complete_files, first_landed_at, NULL, 'unparseable'
FROM r WHERE year IS NULL
