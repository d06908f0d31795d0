-- NPI keys of the read rows (as decimal text) against the loaded table's keys.
WITH l AS (SELECT CAST(Rndrng_NPI AS VARCHAR) AS npi, count(*) AS c FROM provider_records GROUP BY 1),
r AS (SELECT rndrng_npi AS npi, count(*) AS c FROM provider_loaded GROUP BY 1),
j AS (
  SELECT coalesce(l.npi, r.npi) AS npi, coalesce(l.c, 0) AS left_rows, coalesce(r.c, 0) AS right_rows
  FROM (SELECT * FROM l WHERE npi IS NOT NULL) l
  FULL JOIN (SELECT * FROM r WHERE npi IS NOT NULL) r ON l.npi = r.npi
  UNION ALL
  SELECT NULL, coalesce((SELECT c FROM l WHERE npi IS NULL), 0),
         coalesce((SELECT c FROM r WHERE npi IS NULL), 0)
)
SELECT npi, left_rows, right_rows,
       CASE WHEN npi IS NULL THEN 'null_key' WHEN right_rows = 0 THEN 'left_only'
            WHEN left_rows = 0 THEN 'right_only' WHEN left_rows = right_rows THEN 'both_equal'
            ELSE 'both_differ' END AS status
FROM j
WHERE npi IS NOT NULL OR left_rows + right_rows > 0
