SELECT inspection_id, vin, station_id, defect_id, date_key, shift_number,
       seconds AS inspection_duration_seconds, flag AS is_defective_flag,
       model, "trim", color, zone_name, inspection_type, severity_level,
       year(ts)::INT AS "year", month(ts)::INT AS "month", day(ts)::INT AS "day"
FROM cleaned LEFT JOIN vehicles USING (vin)
