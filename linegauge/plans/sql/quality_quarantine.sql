SELECT inspection_id, vin, station_id, raw_code AS defect_id, raw_time AS "timestamp",
       raw_seconds AS inspection_duration_seconds,
       concat_ws(',',
           if(vin IS NOT NULL, NULL, 'vin_complete'),
           if(length(vin) = 17, NULL, 'vin_length'),
           if(ts IS NOT NULL, NULL, 'timestamp_complete'),
           if(seconds >= 0, NULL, 'duration_nonnegative')) AS failed_rules
FROM cleaned
WHERE failed_rules <> ''
