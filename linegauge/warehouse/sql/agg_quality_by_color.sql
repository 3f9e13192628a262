SELECT date_key, color, coalesce(severity_level, 'UNKNOWN') AS severity_level, count(inspection_id) AS defect_count
FROM cleaned LEFT JOIN vehicles USING (vin)
WHERE flag = 1
GROUP BY ALL
