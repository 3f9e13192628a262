SELECT d.vin, d.station_id, d.ts AS found_at, d.defect_id, min(c.ts) AS cleared_at,
       date_diff('second', d.ts, min(c.ts)) AS rework_seconds
FROM (FROM visits WHERE flag = 1) d
LEFT JOIN (FROM visits WHERE flag = 0) c ON c.vin = d.vin AND c.station_id = d.station_id AND c.ts > d.ts
GROUP BY 1, 2, 3, 4
