-- The ten most frequent present values of every text column of provider_records.
WITH cells AS (
  SELECT unnest(['Rndrng_Prvdr_Last_Org_Name', 'Rndrng_Prvdr_First_Name', 'Rndrng_Prvdr_MI',
                 'Rndrng_Prvdr_Crdntls', 'Rndrng_Prvdr_Gndr', 'Rndrng_Prvdr_Ent_Cd', 'Rndrng_Prvdr_St1',
                 'Rndrng_Prvdr_City', 'Rndrng_Prvdr_State_Abrvtn', 'Rndrng_Prvdr_Zip5', 'Rndrng_Prvdr_Type',
                 'Rndrng_Prvdr_Mdcr_Prtcptg_Ind', 'src_file']) AS column_name,
         unnest([Rndrng_Prvdr_Last_Org_Name, Rndrng_Prvdr_First_Name, Rndrng_Prvdr_MI, Rndrng_Prvdr_Crdntls,
                 Rndrng_Prvdr_Gndr, Rndrng_Prvdr_Ent_Cd, Rndrng_Prvdr_St1, Rndrng_Prvdr_City,
                 Rndrng_Prvdr_State_Abrvtn, Rndrng_Prvdr_Zip5, Rndrng_Prvdr_Type,
                 Rndrng_Prvdr_Mdcr_Prtcptg_Ind, src_file]) AS value
  FROM provider_records),
c AS (SELECT column_name, value, count(*) AS row_count FROM cells WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value COLLATE "C" ASC) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, row_count FROM r WHERE rank <= 10
