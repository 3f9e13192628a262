SELECT date_key, shift_number,
       count(inspection_id) AS total_cars_inspected,
       sum(flag)::BIGINT AS total_defective_cars,
       ((200 * sum(seconds) + count(seconds)) // (2 * count(seconds))) / 100 AS avg_processing_time_sec
FROM cleaned LEFT JOIN vehicles USING (vin)
GROUP BY ALL
