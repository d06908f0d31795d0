-- Rows of the first-landed file (as the loaded table spells them) against the
-- loaded table, as multisets: distinct rows whose number of copies differs.
WITH f AS (SELECT src_file FROM provider_records ORDER BY landed_at, src_file LIMIT 1),
l AS (
  SELECT CAST(Rndrng_NPI AS VARCHAR) AS rndrng_npi,
         Rndrng_Prvdr_Last_Org_Name AS rndrng_prvdr_last_org_name,
         Rndrng_Prvdr_First_Name AS rndrng_prvdr_first_name,
         Rndrng_Prvdr_MI AS rndrng_prvdr_mi,
         Rndrng_Prvdr_Crdntls AS rndrng_prvdr_crdntls,
         Rndrng_Prvdr_Gndr AS rndrng_prvdr_gndr,
         Rndrng_Prvdr_Ent_Cd AS rndrng_prvdr_ent_cd,
         Rndrng_Prvdr_St1 AS rndrng_prvdr_st1,
         Rndrng_Prvdr_City AS rndrng_prvdr_city,
         Rndrng_Prvdr_State_Abrvtn AS rndrng_prvdr_state_abrvtn,
         Rndrng_Prvdr_Zip5 AS rndrng_prvdr_zip5,
         Rndrng_Prvdr_Type AS rndrng_prvdr_type,
         Rndrng_Prvdr_Mdcr_Prtcptg_Ind AS rndrng_prvdr_mdcr_prtcptg_ind,
         Tot_HCPCS_Cds AS tot_hcpcs_cds,
         Tot_Benes AS tot_benes,
         Tot_Srvcs AS tot_srvcs,
         Tot_Sbmtd_Chrg AS tot_sbmtd_chrg,
         Tot_Mdcr_Alowd_Amt AS tot_mdcr_alowd_amt,
         Tot_Mdcr_Pymt_Amt AS tot_mdcr_pymt_amt,
         Tot_Mdcr_Stdzd_Amt AS tot_mdcr_stdzd_amt,
         Bene_Avg_Age AS bene_avg_age,
         Bene_Avg_Risk_Scre AS bene_avg_risk_scre
  FROM provider_records WHERE src_file = (SELECT src_file FROM f)),
u AS (
  SELECT *, 1 AS l, 0 AS r FROM l
  UNION ALL
  SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_first_name, rndrng_prvdr_mi, rndrng_prvdr_crdntls, rndrng_prvdr_gndr, rndrng_prvdr_ent_cd, rndrng_prvdr_st1, rndrng_prvdr_city, rndrng_prvdr_state_abrvtn, rndrng_prvdr_zip5, rndrng_prvdr_type, rndrng_prvdr_mdcr_prtcptg_ind, tot_hcpcs_cds, tot_benes, tot_srvcs, tot_sbmtd_chrg, tot_mdcr_alowd_amt, tot_mdcr_pymt_amt, tot_mdcr_stdzd_amt, bene_avg_age, bene_avg_risk_scre, 0, 1 FROM provider_loaded)
SELECT rndrng_npi, rndrng_prvdr_last_org_name, rndrng_prvdr_first_name, rndrng_prvdr_mi, rndrng_prvdr_crdntls, rndrng_prvdr_gndr, rndrng_prvdr_ent_cd, rndrng_prvdr_st1, rndrng_prvdr_city, rndrng_prvdr_state_abrvtn, rndrng_prvdr_zip5, rndrng_prvdr_type, rndrng_prvdr_mdcr_prtcptg_ind, tot_hcpcs_cds, tot_benes, tot_srvcs, tot_sbmtd_chrg, tot_mdcr_alowd_amt, tot_mdcr_pymt_amt, tot_mdcr_stdzd_amt, bene_avg_age, bene_avg_risk_scre, sum(l) AS left_count, sum(r) AS right_count
FROM u GROUP BY ALL HAVING sum(l) <> sum(r)
