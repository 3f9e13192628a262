SELECT p.vin, p.station_id, p.ts AS passed_at, count(*) AS findings
FROM (SELECT DISTINCT vin, station_id, ts FROM visits WHERE flag = 0) p
JOIN (SELECT DISTINCT vin, station_id, ts FROM visits WHERE flag = 1 AND severity_level = 'CRITICAL') f
    ON f.station_id = p.station_id AND f.vin <> p.vin AND f.ts > p.ts AND f.ts <= p.ts + INTERVAL 1 HOUR
GROUP BY ALL
