SELECT 'row_count' AS section, 'inspection_logs' AS item, count(*)::DOUBLE AS "value" FROM inspection_logs
UNION ALL SELECT 'row_count', 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'row_count', 'stations', count(*) FROM stations
UNION ALL SELECT 'row_count', 'defects', count(*) FROM defects
UNION ALL SELECT 'log_code', defect_id, count(*) FROM inspection_logs GROUP BY defect_id
UNION ALL SELECT 'master_code', defect_id, count(*) FROM defects GROUP BY defect_id
UNION ALL SELECT 'orphan_code', defect_id, count(*) FROM inspection_logs
    WHERE upper(defect_id) <> 'NONE' AND upper(defect_id) NOT IN (SELECT upper(defect_id) FROM defects)
    GROUP BY defect_id
UNION ALL SELECT 'duration', 'min', min(raw_seconds) FROM cleaned
UNION ALL SELECT 'duration', 'max', max(raw_seconds) FROM cleaned
UNION ALL SELECT 'duration', 'avg', sign(total) * ((200 * abs(total) + n) // (2 * n)) / 100
    FROM (SELECT sum(raw_seconds) AS total, count(raw_seconds) AS n FROM cleaned)
UNION ALL SELECT 'timestamp', 'with_slash', count(*) FROM cleaned WHERE raw_time LIKE '%/%'
