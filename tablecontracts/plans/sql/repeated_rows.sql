-- Distinct provider_records rows occurring more than once, with their copies.
SELECT *, count(*) AS copies
FROM provider_records
GROUP BY ALL
HAVING count(*) > 1
