-- NPIs on two or more rows: rows, distinct full rows, files, first and last landing.
WITH r AS (SELECT * FROM provider_records WHERE Rndrng_NPI IS NOT NULL),
d AS (SELECT Rndrng_NPI, count(*) AS k FROM (SELECT DISTINCT * FROM r) x GROUP BY Rndrng_NPI)
SELECT r.Rndrng_NPI AS npi, count(*) AS row_count, any_value(d.k) AS distinct_rows,
       count(DISTINCT src_file) AS file_count, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM r JOIN d USING (Rndrng_NPI)
GROUP BY r.Rndrng_NPI
HAVING count(*) > 1
