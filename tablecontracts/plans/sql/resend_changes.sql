-- Payment of each NPI in the first-landed file against its latest resend.
WITH f AS (SELECT src_file FROM provider_records ORDER BY landed_at, src_file LIMIT 1),
p AS (
  SELECT Rndrng_NPI AS npi, src_file, any_value(landed_at) AS landed_at, count(*) AS n,
         sum(Tot_Mdcr_Pymt_Amt) FILTER (WHERE NOT isnan(Tot_Mdcr_Pymt_Amt)) AS pay
  FROM provider_records WHERE Rndrng_NPI IS NOT NULL GROUP BY 1, 2),
first AS (SELECT p.* FROM p JOIN f USING (src_file)),
later AS (SELECT p.* FROM p WHERE src_file <> (SELECT src_file FROM f)),
latest AS (
  SELECT npi, arg_max(src_file, (landed_at, src_file)) AS latest_file,
         sum(n) AS later_rows FROM later GROUP BY npi)
SELECT first.npi, first.n AS first_rows, latest.later_rows, first.pay AS first_payment,
       latest.latest_file, lp.pay AS latest_payment,
       first.pay IS DISTINCT FROM lp.pay AS changed
FROM first JOIN latest USING (npi)
JOIN later lp ON lp.npi = latest.npi AND lp.src_file = latest.latest_file
