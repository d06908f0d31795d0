-- Length (code points), UTF-8 size, blank, padded and non-ASCII counts of each text column,
-- over present values.  White space is Unicode white space (the class below).
WITH cells AS (
  SELECT unnest(['Rndrng_Prvdr_Last_Org_Name', 'Rndrng_Prvdr_First_Name', 'Rndrng_Prvdr_MI',
                'Rndrng_Prvdr_Crdntls', 'Rndrng_Prvdr_Gndr', 'Rndrng_Prvdr_Ent_Cd',
                'Rndrng_Prvdr_St1', 'Rndrng_Prvdr_City', 'Rndrng_Prvdr_State_Abrvtn',
                'Rndrng_Prvdr_Zip5', 'Rndrng_Prvdr_Type', 'Rndrng_Prvdr_Mdcr_Prtcptg_Ind',
                'src_file']) AS column_name,
         unnest(["Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name", "Rndrng_Prvdr_MI",
                "Rndrng_Prvdr_Crdntls", "Rndrng_Prvdr_Gndr", "Rndrng_Prvdr_Ent_Cd",
                "Rndrng_Prvdr_St1", "Rndrng_Prvdr_City", "Rndrng_Prvdr_State_Abrvtn",
                "Rndrng_Prvdr_Zip5", "Rndrng_Prvdr_Type", "Rndrng_Prvdr_Mdcr_Prtcptg_Ind",
                "src_file"]) AS v
  FROM provider_records),
marked AS (
  SELECT column_name, v,
         regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS blank,
         regexp_matches(v, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AS edge
  FROM cells)
SELECT column_name,
       count(v) AS present_count,
       CAST(min(length(v)) AS INTEGER) AS min_chars,
       CAST(max(length(v)) AS INTEGER) AS max_chars,
       CAST(max(strlen(v)) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE blank) AS blank_count,
       count(*) FILTER (WHERE NOT blank AND edge) AS padded_count,
       count(*) FILTER (WHERE regexp_matches(v, '[^\x00-\x7F]')) AS non_ascii_count
FROM marked
GROUP BY column_name
