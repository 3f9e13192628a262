SELECT n.inspection_id,
       if(count(o.inspection_id) = 0, 'insert', 'update') AS change_type,
       n.correction_id,
       count(o.inspection_id) AS old_rows,
       if(old_rows = 0, NULL, concat_ws(',',
           if(bool_or(o.vin IS DISTINCT FROM n.vin), 'vin', NULL),
           if(bool_or(o.station_id IS DISTINCT FROM n.station_id), 'station_id', NULL),
           if(bool_or(o.defect_id IS DISTINCT FROM n.defect_id), 'defect_id', NULL),
           if(bool_or(o.seconds IS DISTINCT FROM n.seconds), 'inspection_duration_seconds', NULL),
           if(bool_or(o.ts IS DISTINCT FROM n.ts), 'timestamp', NULL))) AS changed_columns
FROM latest n LEFT JOIN cleaned o ON o.inspection_id = n.inspection_id
GROUP BY n.inspection_id, n.correction_id
HAVING changed_columns IS DISTINCT FROM ''
