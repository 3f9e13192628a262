SELECT 'inspection_logs' AS table_name, inspection_id::VARCHAR AS key_value, count(*) AS copies,
       count(DISTINCT l) AS variants,
       concat_ws(',',
           if(count(DISTINCT [vin]) > 1, 'vin', NULL),
           if(count(DISTINCT [station_id]) > 1, 'station_id', NULL),
           if(count(DISTINCT [defect_id]) > 1, 'defect_id', NULL),
           if(count(DISTINCT ["timestamp"]) > 1, 'timestamp', NULL),
           if(count(DISTINCT [inspection_duration_seconds]) > 1, 'inspection_duration_seconds', NULL)
       ) AS differing_columns
FROM inspection_logs l WHERE inspection_id IS NOT NULL GROUP BY inspection_id HAVING count(*) > 1
UNION ALL
SELECT 'vehicles', vin, count(*), count(DISTINCT v),
       concat_ws(',',
           if(count(DISTINCT [model]) > 1, 'model', NULL),
           if(count(DISTINCT ["trim"]) > 1, 'trim', NULL),
           if(count(DISTINCT [color]) > 1, 'color', NULL))
FROM vehicles v WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1
