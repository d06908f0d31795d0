-- The 29-rule provider contract on provider_records, rule by rule.
WITH m AS (
  SELECT
    count(*) AS n,
    count(*) FILTER (WHERE (Rndrng_NPI IS NULL)) AS miss_Rndrng_NPI,
    count(*) FILTER (WHERE (Rndrng_Prvdr_Type IS NULL)) AS miss_Rndrng_Prvdr_Type,
    count(*) FILTER (WHERE (Rndrng_Prvdr_State_Abrvtn IS NULL)) AS miss_Rndrng_Prvdr_State_Abrvtn,
    count(*) FILTER (WHERE (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs))) AS miss_Tot_Srvcs,
    count(*) FILTER (WHERE (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt))) AS miss_Tot_Mdcr_Pymt_Amt,
    count(*) FILTER (WHERE (Tot_Sbmtd_Chrg IS NULL OR isnan(Tot_Sbmtd_Chrg))) AS miss_Tot_Sbmtd_Chrg,
    count(*) FILTER (WHERE (Tot_Mdcr_Alowd_Amt IS NULL OR isnan(Tot_Mdcr_Alowd_Amt))) AS miss_Tot_Mdcr_Alowd_Amt,
    count(*) FILTER (WHERE (Tot_Mdcr_Stdzd_Amt IS NULL OR isnan(Tot_Mdcr_Stdzd_Amt))) AS miss_Tot_Mdcr_Stdzd_Amt,
    count(*) FILTER (WHERE (Tot_Benes IS NULL)) AS miss_Tot_Benes,
    count(*) FILTER (WHERE Rndrng_NPI IS NOT NULL AND length(CAST(Rndrng_NPI AS VARCHAR)) <> 10) AS bad_len,
    count(*) FILTER (WHERE NOT (Tot_Sbmtd_Chrg IS NULL OR isnan(Tot_Sbmtd_Chrg)) AND Tot_Sbmtd_Chrg < 0) AS bad_Tot_Sbmtd_Chrg,
    count(*) FILTER (WHERE NOT (Tot_Mdcr_Alowd_Amt IS NULL OR isnan(Tot_Mdcr_Alowd_Amt)) AND Tot_Mdcr_Alowd_Amt < 0) AS bad_Tot_Mdcr_Alowd_Amt,
    count(*) FILTER (WHERE NOT (Tot_Mdcr_Pymt_Amt IS NULL OR isnan(Tot_Mdcr_Pymt_Amt)) AND Tot_Mdcr_Pymt_Amt < 0) AS bad_Tot_Mdcr_Pymt_Amt,
    count(*) FILTER (WHERE NOT (Tot_Mdcr_Stdzd_Amt IS NULL OR isnan(Tot_Mdcr_Stdzd_Amt)) AND Tot_Mdcr_Stdzd_Amt < 0) AS bad_Tot_Mdcr_Stdzd_Amt,
    count(*) FILTER (WHERE NOT (Tot_Srvcs IS NULL OR isnan(Tot_Srvcs)) AND Tot_Srvcs < 1) AS bad_Tot_Srvcs,
    count(*) FILTER (WHERE NOT (Tot_Benes IS NULL) AND Tot_Benes < 1) AS bad_Tot_Benes,
    count(*) FILTER (WHERE Rndrng_Prvdr_State_Abrvtn IS NOT NULL
      AND Rndrng_Prvdr_State_Abrvtn NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'FL', 'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT', 'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX', 'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY', 'DC', 'PR', 'VI', 'GU', 'MP', 'AS', 'ZZ')) AS bad_state
  FROM provider_records
),
u AS (
  SELECT coalesce(sum(c), 0) AS dup FROM (
    SELECT count(*) AS c FROM provider_records WHERE Rndrng_NPI IS NOT NULL
    GROUP BY Rndrng_NPI HAVING count(*) > 1) d
)
SELECT 1 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Rndrng_NPI' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 2 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Rndrng_Prvdr_Last_Org_Name' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 3 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Rndrng_Prvdr_First_Name' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 4 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Rndrng_Prvdr_Type' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 5 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Rndrng_Prvdr_State_Abrvtn' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 6 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Rndrng_Prvdr_City' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 7 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Tot_Benes' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 8 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Tot_Srvcs' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 9 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Tot_Sbmtd_Chrg' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 10 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Tot_Mdcr_Alowd_Amt' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 11 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Tot_Mdcr_Pymt_Amt' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 12 AS rule_pos, 'schema' AS dimension, 'column_exists' AS check_type, 'Tot_Mdcr_Stdzd_Amt' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 13 AS rule_pos, 'completeness' AS dimension, 'not_null' AS check_type, 'Rndrng_NPI' AS column_name,
  miss_Rndrng_NPI = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Rndrng_NPI AS BIGINT) AS missing_count,
  CAST(miss_Rndrng_NPI AS BIGINT) AS unexpected_count, CAST(CASE WHEN n > 0 THEN 100.0 * miss_Rndrng_NPI / n END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 14 AS rule_pos, 'completeness' AS dimension, 'not_null' AS check_type, 'Rndrng_Prvdr_Type' AS column_name,
  miss_Rndrng_Prvdr_Type = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Rndrng_Prvdr_Type AS BIGINT) AS missing_count,
  CAST(miss_Rndrng_Prvdr_Type AS BIGINT) AS unexpected_count, CAST(CASE WHEN n > 0 THEN 100.0 * miss_Rndrng_Prvdr_Type / n END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 15 AS rule_pos, 'completeness' AS dimension, 'not_null' AS check_type, 'Rndrng_Prvdr_State_Abrvtn' AS column_name,
  miss_Rndrng_Prvdr_State_Abrvtn = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Rndrng_Prvdr_State_Abrvtn AS BIGINT) AS missing_count,
  CAST(miss_Rndrng_Prvdr_State_Abrvtn AS BIGINT) AS unexpected_count, CAST(CASE WHEN n > 0 THEN 100.0 * miss_Rndrng_Prvdr_State_Abrvtn / n END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 16 AS rule_pos, 'completeness' AS dimension, 'not_null' AS check_type, 'Tot_Srvcs' AS column_name,
  miss_Tot_Srvcs = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Srvcs AS BIGINT) AS missing_count,
  CAST(miss_Tot_Srvcs AS BIGINT) AS unexpected_count, CAST(CASE WHEN n > 0 THEN 100.0 * miss_Tot_Srvcs / n END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 17 AS rule_pos, 'completeness' AS dimension, 'not_null' AS check_type, 'Tot_Mdcr_Pymt_Amt' AS column_name,
  miss_Tot_Mdcr_Pymt_Amt = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Mdcr_Pymt_Amt AS BIGINT) AS missing_count,
  CAST(miss_Tot_Mdcr_Pymt_Amt AS BIGINT) AS unexpected_count, CAST(CASE WHEN n > 0 THEN 100.0 * miss_Tot_Mdcr_Pymt_Amt / n END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 18 AS rule_pos, 'type' AS dimension, 'of_type' AS check_type, 'Rndrng_NPI' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST('bigint' AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 19 AS rule_pos, 'type' AS dimension, 'of_type' AS check_type, 'Tot_Mdcr_Pymt_Amt' AS column_name,
  TRUE AS success, CAST(NULL AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST('double' AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 20 AS rule_pos, 'format' AS dimension, 'length_equals' AS check_type, 'Rndrng_NPI' AS column_name,
  bad_len = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Rndrng_NPI AS BIGINT) AS missing_count,
  CAST(bad_len AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Rndrng_NPI > 0 THEN 100.0 * bad_len / (n - miss_Rndrng_NPI) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 21 AS rule_pos, 'range' AS dimension, 'between' AS check_type, 'Tot_Sbmtd_Chrg' AS column_name,
  bad_Tot_Sbmtd_Chrg = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Sbmtd_Chrg AS BIGINT) AS missing_count,
  CAST(bad_Tot_Sbmtd_Chrg AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Tot_Sbmtd_Chrg > 0 THEN 100.0 * bad_Tot_Sbmtd_Chrg / (n - miss_Tot_Sbmtd_Chrg) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 22 AS rule_pos, 'range' AS dimension, 'between' AS check_type, 'Tot_Mdcr_Alowd_Amt' AS column_name,
  bad_Tot_Mdcr_Alowd_Amt = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Mdcr_Alowd_Amt AS BIGINT) AS missing_count,
  CAST(bad_Tot_Mdcr_Alowd_Amt AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Tot_Mdcr_Alowd_Amt > 0 THEN 100.0 * bad_Tot_Mdcr_Alowd_Amt / (n - miss_Tot_Mdcr_Alowd_Amt) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 23 AS rule_pos, 'range' AS dimension, 'between' AS check_type, 'Tot_Mdcr_Pymt_Amt' AS column_name,
  bad_Tot_Mdcr_Pymt_Amt = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Mdcr_Pymt_Amt AS BIGINT) AS missing_count,
  CAST(bad_Tot_Mdcr_Pymt_Amt AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Tot_Mdcr_Pymt_Amt > 0 THEN 100.0 * bad_Tot_Mdcr_Pymt_Amt / (n - miss_Tot_Mdcr_Pymt_Amt) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 24 AS rule_pos, 'range' AS dimension, 'between' AS check_type, 'Tot_Mdcr_Stdzd_Amt' AS column_name,
  bad_Tot_Mdcr_Stdzd_Amt = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Mdcr_Stdzd_Amt AS BIGINT) AS missing_count,
  CAST(bad_Tot_Mdcr_Stdzd_Amt AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Tot_Mdcr_Stdzd_Amt > 0 THEN 100.0 * bad_Tot_Mdcr_Stdzd_Amt / (n - miss_Tot_Mdcr_Stdzd_Amt) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 25 AS rule_pos, 'range' AS dimension, 'between' AS check_type, 'Tot_Srvcs' AS column_name,
  bad_Tot_Srvcs = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Srvcs AS BIGINT) AS missing_count,
  CAST(bad_Tot_Srvcs AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Tot_Srvcs > 0 THEN 100.0 * bad_Tot_Srvcs / (n - miss_Tot_Srvcs) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 26 AS rule_pos, 'range' AS dimension, 'between' AS check_type, 'Tot_Benes' AS column_name,
  bad_Tot_Benes = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Tot_Benes AS BIGINT) AS missing_count,
  CAST(bad_Tot_Benes AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Tot_Benes > 0 THEN 100.0 * bad_Tot_Benes / (n - miss_Tot_Benes) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 27 AS rule_pos, 'categorical' AS dimension, 'in_set' AS check_type, 'Rndrng_Prvdr_State_Abrvtn' AS column_name,
  bad_state = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Rndrng_Prvdr_State_Abrvtn AS BIGINT) AS missing_count,
  CAST(bad_state AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Rndrng_Prvdr_State_Abrvtn > 0 THEN 100.0 * bad_state / (n - miss_Rndrng_Prvdr_State_Abrvtn) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 28 AS rule_pos, 'volume' AS dimension, 'row_count_between' AS check_type, 'TABLE' AS column_name,
  n BETWEEN 1000000 AND 15000000 AS success, CAST(n AS BIGINT) AS element_count, CAST(NULL AS BIGINT) AS missing_count,
  CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent,
  CAST(n AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
UNION ALL
SELECT 29 AS rule_pos, 'uniqueness' AS dimension, 'unique' AS check_type, 'Rndrng_NPI' AS column_name,
  dup = 0 AS success, CAST(n AS BIGINT) AS element_count, CAST(miss_Rndrng_NPI AS BIGINT) AS missing_count,
  CAST(dup AS BIGINT) AS unexpected_count, CAST(CASE WHEN n - miss_Rndrng_NPI > 0 THEN 100.0 * dup / (n - miss_Rndrng_NPI) END AS DOUBLE) AS unexpected_percent,
  CAST(NULL AS VARCHAR) AS observed_value, CAST(NULL AS VARCHAR) AS error FROM m, u
