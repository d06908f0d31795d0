-- Share of provider_records rows breaking at least one row-level provider rule, per state as stored.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY Rndrng_NPI) AS npi_rows FROM provider_records),
f AS (
  SELECT Rndrng_Prvdr_State_Abrvtn AS state,
    ((Rndrng_NPI IS NULL)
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
      OR (NOT (Tot_Benes IS NULL) AND Tot_Benes < 1)
      OR (Rndrng_Prvdr_State_Abrvtn IS NOT NULL AND Rndrng_Prvdr_State_Abrvtn NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'MP', 'AS', 'ZZ'))
      OR (Rndrng_NPI IS NOT NULL AND npi_rows > 1)) AS failing
  FROM r)
SELECT state, count(*) AS rows, count(*) FILTER (WHERE failing) AS failing_rows,
       100.0 * count(*) FILTER (WHERE failing) / count(*) AS failing_percent
FROM f GROUP BY state
