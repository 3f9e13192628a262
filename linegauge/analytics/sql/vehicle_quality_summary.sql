SELECT coalesce(c.vin, v.vin) AS vin, count(v.vin) > 0 AS in_master, count(c.vin) AS inspections,
       count(DISTINCT station_id) AS station_count, count(*) FILTER (flag = 1) AS defective,
       count(*) FILTER (flag = 1 AND severity_level = 'CRITICAL') AS critical,
       coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
       coalesce(string_agg(DISTINCT defect_id, ',' ORDER BY defect_id) FILTER (flag = 1), '') AS defect_codes,
       min(ts) AS first_time, max(ts) AS last_time
FROM (FROM cleaned WHERE vin IS NOT NULL) c FULL JOIN vehicle v ON v.vin = c.vin
GROUP BY 1
