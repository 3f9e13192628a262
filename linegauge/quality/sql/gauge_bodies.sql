SELECT vin FROM cleaned
WHERE regexp_full_match(vin, '[A-Z0-9]{17}')
GROUP BY vin
HAVING count(DISTINCT date_key) >= greatest(5, (SELECT count(DISTINCT date_key) / 2 FROM cleaned))
