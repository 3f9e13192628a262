SELECT station_id, shift_number, inspections,
       sorted[(50 * inspections + 99) // 100] AS p50_seconds,
       sorted[(90 * inspections + 99) // 100] AS p90_seconds,
       sorted[(99 * inspections + 99) // 100] AS p99_seconds
FROM (
    SELECT station_id, shift_number, count(*) AS inspections, list(seconds ORDER BY seconds) AS sorted
    FROM cleaned WHERE seconds IS NOT NULL GROUP BY ALL
)
