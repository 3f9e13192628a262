SELECT zone_name, shift_number, count(*) AS inspections,
       ((200 * sum(seconds) + count(seconds)) // (2 * count(seconds))) / 100 AS avg_inspection_time,
       min(seconds) AS min_inspection_time, max(seconds) AS max_inspection_time
FROM cleaned
GROUP BY ALL
