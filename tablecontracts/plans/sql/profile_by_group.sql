-- Rows and missing values (null, or NaN in double columns) per column within each provider type.
WITH a AS (
  SELECT "Rndrng_Prvdr_Type" AS provider_type, count(*) AS rows,
         count(*) FILTER (WHERE "Rndrng_NPI" IS NULL) AS m1,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Last_Org_Name" IS NULL) AS m2,
         count(*) FILTER (WHERE "Rndrng_Prvdr_First_Name" IS NULL) AS m3,
         count(*) FILTER (WHERE "Rndrng_Prvdr_MI" IS NULL) AS m4,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Crdntls" IS NULL) AS m5,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Gndr" IS NULL) AS m6,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Ent_Cd" IS NULL) AS m7,
         count(*) FILTER (WHERE "Rndrng_Prvdr_St1" IS NULL) AS m8,
         count(*) FILTER (WHERE "Rndrng_Prvdr_City" IS NULL) AS m9,
         count(*) FILTER (WHERE "Rndrng_Prvdr_State_Abrvtn" IS NULL) AS m10,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Zip5" IS NULL) AS m11,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Type" IS NULL) AS m12,
         count(*) FILTER (WHERE "Rndrng_Prvdr_Mdcr_Prtcptg_Ind" IS NULL) AS m13,
         count(*) FILTER (WHERE "Tot_HCPCS_Cds" IS NULL) AS m14,
         count(*) FILTER (WHERE "Tot_Benes" IS NULL) AS m15,
         count(*) FILTER (WHERE "Tot_Srvcs" IS NULL OR isnan("Tot_Srvcs")) AS m16,
         count(*) FILTER (WHERE "Tot_Sbmtd_Chrg" IS NULL OR isnan("Tot_Sbmtd_Chrg")) AS m17,
         count(*) FILTER (WHERE "Tot_Mdcr_Alowd_Amt" IS NULL OR isnan("Tot_Mdcr_Alowd_Amt")) AS m18,
         count(*) FILTER (WHERE "Tot_Mdcr_Pymt_Amt" IS NULL OR isnan("Tot_Mdcr_Pymt_Amt")) AS m19,
         count(*) FILTER (WHERE "Tot_Mdcr_Stdzd_Amt" IS NULL OR isnan("Tot_Mdcr_Stdzd_Amt")) AS m20,
         count(*) FILTER (WHERE "Bene_Avg_Age" IS NULL OR isnan("Bene_Avg_Age")) AS m21,
         count(*) FILTER (WHERE "Bene_Avg_Risk_Scre" IS NULL OR isnan("Bene_Avg_Risk_Scre")) AS m22,
         count(*) FILTER (WHERE "src_file" IS NULL) AS m23,
         count(*) FILTER (WHERE "landed_at" IS NULL) AS m24
  FROM provider_records
  GROUP BY "Rndrng_Prvdr_Type"),
cells AS (
  SELECT provider_type, rows,
         unnest(['Rndrng_NPI', 'Rndrng_Prvdr_Last_Org_Name', 'Rndrng_Prvdr_First_Name',
                'Rndrng_Prvdr_MI', 'Rndrng_Prvdr_Crdntls', 'Rndrng_Prvdr_Gndr',
                'Rndrng_Prvdr_Ent_Cd', 'Rndrng_Prvdr_St1', 'Rndrng_Prvdr_City',
                'Rndrng_Prvdr_State_Abrvtn', 'Rndrng_Prvdr_Zip5', 'Rndrng_Prvdr_Type',
                'Rndrng_Prvdr_Mdcr_Prtcptg_Ind', 'Tot_HCPCS_Cds', 'Tot_Benes', 'Tot_Srvcs',
                'Tot_Sbmtd_Chrg', 'Tot_Mdcr_Alowd_Amt', 'Tot_Mdcr_Pymt_Amt',
                'Tot_Mdcr_Stdzd_Amt', 'Bene_Avg_Age', 'Bene_Avg_Risk_Scre', 'src_file',
                'landed_at']) AS column_name,
         unnest([m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15, m16, m17, m18,
                m19, m20, m21, m22, m23, m24]) AS missing_count
  FROM a)
SELECT provider_type, column_name, rows, missing_count,
       CAST(missing_count AS DOUBLE) * 100.0 / rows AS missing_percent
FROM cells
