-- Pairs of the provider file suite's row-level rules broken by the same row, with each
-- rule's own count of breaking rows.  Uniqueness is judged over the whole table.
WITH r AS (
  SELECT *, row_number() OVER () AS rid, count(*) OVER (PARTITION BY Rndrng_NPI) AS npi_rows
  FROM provider_records),
flags AS (
  SELECT rid, unnest([
      CASE WHEN Rndrng_NPI IS NULL THEN 13 END,
      CASE WHEN Rndrng_Prvdr_Type IS NULL THEN 14 END,
      CASE WHEN Rndrng_Prvdr_State_Abrvtn IS NULL THEN 15 END,
      CASE WHEN Tot_Srvcs IS NULL OR isnan(Tot_Srvcs) THEN 16 END,
      CASE WHEN Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt) THEN 17 END,
      CASE WHEN Rndrng_NPI IS NOT NULL AND length(CAST(Rndrng_NPI AS VARCHAR)) <> 10 THEN 20 END,
      CASE WHEN NOT (Tot_Sbmtd_Chrg IS NULL OR isnan(Tot_Sbmtd_Chrg)) AND Tot_Sbmtd_Chrg < 0 THEN 21 END,
      CASE WHEN NOT (Tot_Mdcr_Alowd_Amt IS NULL OR isnan(Tot_Mdcr_Alowd_Amt)) AND Tot_Mdcr_Alowd_Amt < 0 THEN 22 END,
      CASE WHEN NOT (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) AND Tot_Mdcr_Pymt_Amt < 0 THEN 23 END,
      CASE WHEN NOT (Tot_Mdcr_Stdzd_Amt IS NULL OR isnan(Tot_Mdcr_Stdzd_Amt)) AND Tot_Mdcr_Stdzd_Amt < 0 THEN 24 END,
      CASE WHEN NOT (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) AND Tot_Srvcs < 1 THEN 25 END,
      CASE WHEN Tot_Benes IS NOT NULL AND Tot_Benes < 1 THEN 26 END,
      CASE WHEN Rndrng_Prvdr_State_Abrvtn IS NOT NULL AND Rndrng_Prvdr_State_Abrvtn NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'MP', 'AS', 'ZZ') THEN 27 END,
      CASE WHEN Rndrng_NPI IS NOT NULL AND npi_rows > 1 THEN 29 END]) AS rule_pos
  FROM r),
b AS (SELECT rid, rule_pos FROM flags WHERE rule_pos IS NOT NULL),
own AS (SELECT rule_pos, count(*) AS n FROM b GROUP BY rule_pos),
pairs AS (
  SELECT x.rule_pos AS rule_a, y.rule_pos AS rule_b, count(*) AS row_count
  FROM b x JOIN b y ON x.rid = y.rid AND x.rule_pos < y.rule_pos
  GROUP BY x.rule_pos, y.rule_pos)
SELECT CAST(p.rule_a AS INTEGER) AS rule_a, CAST(p.rule_b AS INTEGER) AS rule_b, p.row_count,
       a.n AS rule_a_rows, c.n AS rule_b_rows
FROM pairs p JOIN own a ON a.rule_pos = p.rule_a JOIN own c ON c.rule_pos = p.rule_b
