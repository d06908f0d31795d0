WITH cells AS (
  UNPIVOT (SELECT Rndrng_Prvdr_Last_Org_Name, Rndrng_Prvdr_First_Name, Rndrng_Prvdr_MI, Rndrng_Prvdr_Crdntls,
                  Rndrng_Prvdr_Gndr, Rndrng_Prvdr_Ent_Cd, Rndrng_Prvdr_City, Rndrng_Prvdr_State_Abrvtn,
                  Rndrng_Prvdr_Type, Rndrng_Prvdr_Mdcr_Prtcptg_Ind FROM provider_records)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), counts AS (
  SELECT column_name, value, count(*) AS row_count,
         translate(regexp_replace(value, '[^\p{L}\p{N}]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
  FROM cells GROUP BY column_name, value
)
SELECT column_name, value, row_count,
       first_value(value) OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, value) AS main_value
FROM counts WHERE plain <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, plain) > 1
