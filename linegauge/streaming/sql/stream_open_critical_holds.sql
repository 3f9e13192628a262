SELECT vin, station_id, count(*) AS open_findings, min(found_at) AS held_since,
       first(defect_id ORDER BY found_at DESC, defect_id) AS defect_id
FROM ${analytics/defect_rework_times} JOIN defects USING (defect_id)
WHERE severity_level = 'CRITICAL' AND cleared_at IS NULL
GROUP BY vin, station_id
