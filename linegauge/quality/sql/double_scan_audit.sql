SELECT vin, station_id, ts AS inspected_at, min(inspection_id) AS first_id, max(inspection_id) AS last_id,
       count(*) AS row_count, count(DISTINCT flag) > 1 AS verdicts_differ
FROM visits
WHERE inspection_id IS NOT NULL
GROUP BY vin, station_id, ts
HAVING count(DISTINCT inspection_id) > 1
