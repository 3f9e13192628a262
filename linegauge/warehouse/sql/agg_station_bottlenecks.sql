SELECT date_key, listed_station AS station_id, zone_name, shift_number,
       ((200 * sum(seconds) + count(seconds)) // (2 * count(seconds))) / 100 AS avg_inspection_time,
       min(seconds) AS min_inspection_time, max(seconds) AS max_inspection_time
FROM cleaned LEFT JOIN vehicles USING (vin)
GROUP BY ALL
