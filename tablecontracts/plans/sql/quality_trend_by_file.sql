-- Each landed file judged alone by the provider file suite, in landing order: rows, failed
-- rules, rows breaking a row-level rule, and rules failing here that passed in the file before.
-- The schema and type rules pass on every file of this table, so only the value, volume
-- (1,000,000 to 15,000,000 rows) and uniqueness rules can fail.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY src_file, landed_at, Rndrng_NPI) AS npi_rows
  FROM provider_records),
per AS (
  SELECT src_file, landed_at, count(*) AS rows,
         count(*) FILTER (WHERE (Rndrng_NPI IS NULL)
            OR (Rndrng_Prvdr_Type IS NULL)
            OR (Rndrng_Prvdr_State_Abrvtn IS NULL)
            OR (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs))
            OR (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt))
            OR (Rndrng_NPI IS NOT NULL AND length(CAST(Rndrng_NPI AS VARCHAR)) <> 10)
            OR (NOT (Tot_Sbmtd_Chrg IS NULL OR isnan(Tot_Sbmtd_Chrg)) AND Tot_Sbmtd_Chrg < 0)
            OR (NOT (Tot_Mdcr_Alowd_Amt IS NULL OR isnan(Tot_Mdcr_Alowd_Amt)) AND Tot_Mdcr_Alowd_Amt < 0)
            OR (NOT (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) AND Tot_Mdcr_Pymt_Amt < 0)
            OR (NOT (Tot_Mdcr_Stdzd_Amt IS NULL OR isnan(Tot_Mdcr_Stdzd_Amt)) AND Tot_Mdcr_Stdzd_Amt < 0)
            OR (NOT (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) AND Tot_Srvcs < 1)
            OR (Tot_Benes IS NOT NULL AND Tot_Benes < 1)
            OR (Rndrng_Prvdr_State_Abrvtn IS NOT NULL AND Rndrng_Prvdr_State_Abrvtn NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'MP', 'AS', 'ZZ'))
            OR (Rndrng_NPI IS NOT NULL AND npi_rows > 1)) AS failing_rows,
         count(*) FILTER (WHERE Rndrng_NPI IS NULL) AS b13,
         count(*) FILTER (WHERE Rndrng_Prvdr_Type IS NULL) AS b14,
         count(*) FILTER (WHERE Rndrng_Prvdr_State_Abrvtn IS NULL) AS b15,
         count(*) FILTER (WHERE Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) AS b16,
         count(*) FILTER (WHERE Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) AS b17,
         count(*) FILTER (WHERE Rndrng_NPI IS NOT NULL AND length(CAST(Rndrng_NPI AS VARCHAR)) <> 10) AS b20,
         count(*) FILTER (WHERE NOT (Tot_Sbmtd_Chrg IS NULL OR isnan(Tot_Sbmtd_Chrg)) AND Tot_Sbmtd_Chrg < 0) AS b21,
         count(*) FILTER (WHERE NOT (Tot_Mdcr_Alowd_Amt IS NULL OR isnan(Tot_Mdcr_Alowd_Amt)) AND Tot_Mdcr_Alowd_Amt < 0) AS b22,
         count(*) FILTER (WHERE NOT (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) AND Tot_Mdcr_Pymt_Amt < 0) AS b23,
         count(*) FILTER (WHERE NOT (Tot_Mdcr_Stdzd_Amt IS NULL OR isnan(Tot_Mdcr_Stdzd_Amt)) AND Tot_Mdcr_Stdzd_Amt < 0) AS b24,
         count(*) FILTER (WHERE NOT (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) AND Tot_Srvcs < 1) AS b25,
         count(*) FILTER (WHERE Tot_Benes IS NOT NULL AND Tot_Benes < 1) AS b26,
         count(*) FILTER (WHERE Rndrng_Prvdr_State_Abrvtn IS NOT NULL AND Rndrng_Prvdr_State_Abrvtn NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'MP', 'AS', 'ZZ')) AS b27,
         count(*) FILTER (WHERE Rndrng_NPI IS NOT NULL AND npi_rows > 1) AS b29
  FROM r GROUP BY src_file, landed_at),
ok AS (
  SELECT src_file, landed_at, rows, failing_rows,
         b13 = 0 AS s13,
         b14 = 0 AS s14,
         b15 = 0 AS s15,
         b16 = 0 AS s16,
         b17 = 0 AS s17,
         b20 = 0 AS s20,
         b21 = 0 AS s21,
         b22 = 0 AS s22,
         b23 = 0 AS s23,
         b24 = 0 AS s24,
         b25 = 0 AS s25,
         b26 = 0 AS s26,
         b27 = 0 AS s27,
         b29 = 0 AS s29,
         rows BETWEEN 1000000 AND 15000000 AS s28
  FROM per)
SELECT src_file, landed_at,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       rows,
       CAST(CAST(NOT s13 AS INTEGER) + CAST(NOT s14 AS INTEGER) + CAST(NOT s15 AS INTEGER) + CAST(NOT s16 AS INTEGER) + CAST(NOT s17 AS INTEGER) + CAST(NOT s20 AS INTEGER) + CAST(NOT s21 AS INTEGER) + CAST(NOT s22 AS INTEGER) + CAST(NOT s23 AS INTEGER) + CAST(NOT s24 AS INTEGER) + CAST(NOT s25 AS INTEGER) + CAST(NOT s26 AS INTEGER) + CAST(NOT s27 AS INTEGER) + CAST(NOT s29 AS INTEGER) + CAST(NOT s28 AS INTEGER) AS INTEGER) AS rules_failed,
       failing_rows,
       CAST(CASE WHEN row_number() OVER w > 1 THEN
         CAST(NOT s13 AND lag(s13) OVER w AS INTEGER) + CAST(NOT s14 AND lag(s14) OVER w AS INTEGER) + CAST(NOT s15 AND lag(s15) OVER w AS INTEGER) + CAST(NOT s16 AND lag(s16) OVER w AS INTEGER) + CAST(NOT s17 AND lag(s17) OVER w AS INTEGER) + CAST(NOT s20 AND lag(s20) OVER w AS INTEGER) + CAST(NOT s21 AND lag(s21) OVER w AS INTEGER) + CAST(NOT s22 AND lag(s22) OVER w AS INTEGER) + CAST(NOT s23 AND lag(s23) OVER w AS INTEGER) + CAST(NOT s24 AND lag(s24) OVER w AS INTEGER) + CAST(NOT s25 AND lag(s25) OVER w AS INTEGER) + CAST(NOT s26 AND lag(s26) OVER w AS INTEGER) + CAST(NOT s27 AND lag(s27) OVER w AS INTEGER) + CAST(NOT s29 AND lag(s29) OVER w AS INTEGER) + CAST(NOT s28 AND lag(s28) OVER w AS INTEGER)
       END AS INTEGER) AS newly_failing
FROM ok
WINDOW w AS (ORDER BY landed_at, src_file)
