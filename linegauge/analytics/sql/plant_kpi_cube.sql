SELECT grouping(month_key, shift_number, zone_name, model)::INT AS rollup_mask,
       month_key, shift_number, zone_name, model,
       count(*) AS inspections, sum(flag)::BIGINT AS defective, count(DISTINCT vin) AS cars,
       avg(seconds) AS avg_seconds
FROM (SELECT *, date_key // 100 AS month_key FROM cleaned LEFT JOIN vehicle USING (vin))
GROUP BY CUBE (month_key, shift_number, zone_name, model)
HAVING count(*) > 0
