SELECT date_key, model,
       count(*) FILTER (severity_level = 'CRITICAL') AS critical_defects,
       count(*) FILTER (severity_level = 'MINOR') AS minor_defects,
       count(*) FILTER (severity_level IS NULL) AS unknown_defects,
       count(inspection_id) AS total_defects
FROM cleaned LEFT JOIN vehicles USING (vin)
WHERE flag = 1
GROUP BY ALL
