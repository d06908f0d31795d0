-- provider_records with each column renamed: trimmed, lower case, spaces as underscores.
SELECT "Rndrng_NPI" AS rndrng_npi,
       "Rndrng_Prvdr_Last_Org_Name" AS rndrng_prvdr_last_org_name,
       "Rndrng_Prvdr_First_Name" AS rndrng_prvdr_first_name,
       "Rndrng_Prvdr_MI" AS rndrng_prvdr_mi,
       "Rndrng_Prvdr_Crdntls" AS rndrng_prvdr_crdntls,
       "Rndrng_Prvdr_Gndr" AS rndrng_prvdr_gndr,
       "Rndrng_Prvdr_Ent_Cd" AS rndrng_prvdr_ent_cd,
       "Rndrng_Prvdr_St1" AS rndrng_prvdr_st1,
       "Rndrng_Prvdr_City" AS rndrng_prvdr_city,
       "Rndrng_Prvdr_State_Abrvtn" AS rndrng_prvdr_state_abrvtn,
       "Rndrng_Prvdr_Zip5" AS rndrng_prvdr_zip5,
       "Rndrng_Prvdr_Type" AS rndrng_prvdr_type,
       "Rndrng_Prvdr_Mdcr_Prtcptg_Ind" AS rndrng_prvdr_mdcr_prtcptg_ind,
       "Tot_HCPCS_Cds" AS tot_hcpcs_cds,
       "Tot_Benes" AS tot_benes,
       "Tot_Srvcs" AS tot_srvcs,
       "Tot_Sbmtd_Chrg" AS tot_sbmtd_chrg,
       "Tot_Mdcr_Alowd_Amt" AS tot_mdcr_alowd_amt,
       "Tot_Mdcr_Pymt_Amt" AS tot_mdcr_pymt_amt,
       "Tot_Mdcr_Stdzd_Amt" AS tot_mdcr_stdzd_amt,
       "Bene_Avg_Age" AS bene_avg_age,
       "Bene_Avg_Risk_Scre" AS bene_avg_risk_scre,
       "src_file" AS src_file,
       "landed_at" AS landed_at
FROM provider_records
