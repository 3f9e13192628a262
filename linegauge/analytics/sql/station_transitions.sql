WITH steps AS (
    SELECT vin, station_id AS from_station, lead(station_id) OVER route AS to_station,
           date_diff('second', ts, lead(ts) OVER route) AS gap
    FROM (SELECT DISTINCT vin, ts, station_id FROM visits)
    WINDOW route AS (PARTITION BY vin ORDER BY ts, station_id)
)
SELECT from_station, to_station, count(*) AS moves, count(DISTINCT vin) AS cars, avg(gap) AS avg_gap_seconds,
       max(gap) AS max_gap_seconds
FROM steps WHERE to_station IS NOT NULL
GROUP BY ALL
