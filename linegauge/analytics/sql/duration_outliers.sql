WITH limits AS (
    SELECT station_id, 4 * sorted[(3 * len(sorted) + 3) // 4] - 3 * sorted[(len(sorted) + 3) // 4] AS limit_seconds
    FROM (SELECT station_id, list(seconds ORDER BY seconds) AS sorted FROM cleaned WHERE seconds >= 0 GROUP BY ALL)
)
SELECT inspection_id, vin, c.station_id, seconds AS duration_seconds, limit_seconds
FROM cleaned c JOIN limits l ON c.station_id IS NOT DISTINCT FROM l.station_id AND seconds > limit_seconds
