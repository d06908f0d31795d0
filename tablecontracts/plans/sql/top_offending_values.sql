-- The 20 most frequent offending values of each value rule of the provider contract
-- (offending values as in unexpected_values), ranked by count, then value text, then number.
WITH v AS (
  SELECT 13 AS rule_pos, CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_number,
         count(*) AS row_count
  FROM provider_records WHERE (Rndrng_NPI IS NULL) HAVING count(*) > 0
  UNION ALL
  SELECT 14 AS rule_pos, CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_number,
         count(*) AS row_count
  FROM provider_records WHERE (Rndrng_Prvdr_Type IS NULL) HAVING count(*) > 0
  UNION ALL
  SELECT 15 AS rule_pos, CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_number,
         count(*) AS row_count
  FROM provider_records WHERE (Rndrng_Prvdr_State_Abrvtn IS NULL) HAVING count(*) > 0
  UNION ALL
  SELECT 16 AS rule_pos, CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_number,
         count(*) AS row_count
  FROM provider_records WHERE (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) HAVING count(*) > 0
  UNION ALL
  SELECT 17 AS rule_pos, CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_number,
         count(*) AS row_count
  FROM provider_records WHERE (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) HAVING count(*) > 0
  UNION ALL
  SELECT 20, NULL, CAST(Rndrng_NPI AS DOUBLE), count(*) FROM provider_records
  WHERE Rndrng_NPI IS NOT NULL AND length(CAST(Rndrng_NPI AS VARCHAR)) <> 10 GROUP BY Rndrng_NPI
  UNION ALL
  SELECT 21, NULL, CAST(Tot_Sbmtd_Chrg AS DOUBLE), count(*) FROM provider_records
  WHERE NOT (Tot_Sbmtd_Chrg IS NULL OR isnan(Tot_Sbmtd_Chrg)) AND Tot_Sbmtd_Chrg < 0 GROUP BY Tot_Sbmtd_Chrg
  UNION ALL
  SELECT 22, NULL, CAST(Tot_Mdcr_Alowd_Amt AS DOUBLE), count(*) FROM provider_records
  WHERE NOT (Tot_Mdcr_Alowd_Amt IS NULL OR isnan(Tot_Mdcr_Alowd_Amt)) AND Tot_Mdcr_Alowd_Amt < 0 GROUP BY Tot_Mdcr_Alowd_Amt
  UNION ALL
  SELECT 23, NULL, CAST(Tot_Mdcr_Pymt_Amt AS DOUBLE), count(*) FROM provider_records
  WHERE NOT (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) AND Tot_Mdcr_Pymt_Amt < 0 GROUP BY Tot_Mdcr_Pymt_Amt
  UNION ALL
  SELECT 24, NULL, CAST(Tot_Mdcr_Stdzd_Amt AS DOUBLE), count(*) FROM provider_records
  WHERE NOT (Tot_Mdcr_Stdzd_Amt IS NULL OR isnan(Tot_Mdcr_Stdzd_Amt)) AND Tot_Mdcr_Stdzd_Amt < 0 GROUP BY Tot_Mdcr_Stdzd_Amt
  UNION ALL
  SELECT 25, NULL, CAST(Tot_Srvcs AS DOUBLE), count(*) FROM provider_records
  WHERE NOT (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) AND Tot_Srvcs < 1 GROUP BY Tot_Srvcs
  UNION ALL
  SELECT 26, NULL, CAST(Tot_Benes AS DOUBLE), count(*) FROM provider_records
  WHERE NOT (Tot_Benes IS NULL) AND Tot_Benes < 1 GROUP BY Tot_Benes
  UNION ALL
  SELECT 27, Rndrng_Prvdr_State_Abrvtn, NULL, count(*) FROM provider_records
  WHERE Rndrng_Prvdr_State_Abrvtn IS NOT NULL AND Rndrng_Prvdr_State_Abrvtn NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'MP', 'AS', 'ZZ')
  GROUP BY Rndrng_Prvdr_State_Abrvtn
  UNION ALL
  SELECT 29, NULL, CAST(Rndrng_NPI AS DOUBLE), count(*) FROM provider_records
  WHERE Rndrng_NPI IS NOT NULL GROUP BY Rndrng_NPI HAVING count(*) > 1),
ranked AS (
  SELECT rule_pos, value_string, value_number, row_count,
         row_number() OVER (PARTITION BY rule_pos ORDER BY row_count DESC,
                            value_string ASC NULLS FIRST, value_number ASC NULLS FIRST) AS rank
  FROM v)
SELECT CAST(rule_pos AS INTEGER) AS rule_pos, CAST(rank AS INTEGER) AS rank, value_string,
       value_number, row_count
FROM ranked WHERE rank <= 20
