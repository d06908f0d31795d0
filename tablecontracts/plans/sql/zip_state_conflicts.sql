WITH allowed AS (
  SELECT zip_prefix, list_sort(list(DISTINCT state)) AS states FROM zip_prefix_states GROUP BY zip_prefix
), judged AS (
  SELECT r.*, a.states,
         CASE WHEN NOT regexp_full_match(Rndrng_Prvdr_Zip5, '[0-9]{5}') THEN 'malformed_zip'
              WHEN a.states IS NULL THEN 'unknown_prefix'
              WHEN NOT list_contains(a.states, Rndrng_Prvdr_State_Abrvtn) THEN 'other_state' END AS reason
  FROM provider_records r LEFT JOIN allowed a ON a.zip_prefix = substr(Rndrng_Prvdr_Zip5, 1, 3)
  WHERE Rndrng_Prvdr_Zip5 IS NOT NULL AND Rndrng_Prvdr_State_Abrvtn IS NOT NULL
)
SELECT Rndrng_NPI AS npi, Rndrng_Prvdr_Zip5 AS zip5, Rndrng_Prvdr_State_Abrvtn AS state, src_file, reason,
       CASE WHEN reason = 'other_state' THEN states END AS allowed_states
FROM judged WHERE reason IS NOT NULL
