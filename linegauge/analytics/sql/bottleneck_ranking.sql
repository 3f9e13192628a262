SELECT date_key, shift_number,
       row_number() OVER (PARTITION BY date_key, shift_number ORDER BY sum(seconds) / count(*) DESC, station_id)::INT
           AS "position",
       station_id, zone_name, count(*) AS inspections, avg(seconds) AS avg_seconds,
       min(zone_mean) AS zone_avg_seconds
FROM (
    SELECT *, avg(seconds) OVER (PARTITION BY date_key, shift_number, zone_name) AS zone_mean
    FROM cleaned WHERE ts IS NOT NULL AND seconds IS NOT NULL AND listed_station IS NOT NULL
)
GROUP BY date_key, shift_number, station_id, zone_name
QUALIFY "position" <= 3
