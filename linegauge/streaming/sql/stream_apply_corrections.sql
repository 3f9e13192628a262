SELECT inspection_id, vin, station_id, defect_id, date_key, shift_number,
       seconds AS inspection_duration_seconds, flag AS is_defective_flag, correction_id
FROM corrected
