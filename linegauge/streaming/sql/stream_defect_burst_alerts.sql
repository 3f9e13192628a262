WITH found AS (SELECT DISTINCT station_id, defect_id, ts, vin FROM visits WHERE defect_id NOT IN ('NONE', 'UNKNOWN'))
SELECT a.station_id, a.defect_id, a.ts AS alert_at, count(*) AS findings
FROM (SELECT DISTINCT station_id, defect_id, ts FROM found) a
JOIN found b ON a.station_id = b.station_id AND a.defect_id = b.defect_id
    AND b.ts BETWEEN a.ts - INTERVAL 2 HOUR AND a.ts
GROUP BY ALL
HAVING count(*) >= 3
