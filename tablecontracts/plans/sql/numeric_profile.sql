-- Exact summary of each numeric measure over present (non-null, non-NaN) values.
WITH cells AS (
  SELECT unnest(['Tot_HCPCS_Cds', 'Tot_Benes', 'Tot_Srvcs', 'Tot_Sbmtd_Chrg', 'Tot_Mdcr_Alowd_Amt',
                 'Tot_Mdcr_Pymt_Amt', 'Tot_Mdcr_Stdzd_Amt', 'Bene_Avg_Age', 'Bene_Avg_Risk_Scre']) AS column_name,
         unnest([CAST(Tot_HCPCS_Cds AS DOUBLE), CAST(Tot_Benes AS DOUBLE), Tot_Srvcs, Tot_Sbmtd_Chrg,
                 Tot_Mdcr_Alowd_Amt, Tot_Mdcr_Pymt_Amt, Tot_Mdcr_Stdzd_Amt, Bene_Avg_Age,
                 Bene_Avg_Risk_Scre]) AS v
  FROM provider_records)
SELECT column_name,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS present_count,
       count(*) FILTER (WHERE isnan(v)) AS nan_count,
       min(v) FILTER (WHERE NOT isnan(v)) AS min_value,
       max(v) FILTER (WHERE NOT isnan(v)) AS max_value,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean_value,
       stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev_value,
       count(*) FILTER (WHERE v = 0) AS zero_count,
       count(*) FILTER (WHERE v < 0) AS negative_count
FROM cells GROUP BY column_name
