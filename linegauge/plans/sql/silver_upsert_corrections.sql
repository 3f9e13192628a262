SELECT inspection_id, vin, station_id, defect_id, seconds AS inspection_duration_seconds, ts AS "timestamp",
       correction_id
FROM corrected
