SELECT *, defect_count / sum(defect_count) OVER (PARTITION BY zone_name) AS zone_share
FROM (
    SELECT zone_name, inspection_type, coalesce(severity_level, 'UNKNOWN') AS severity_level,
           count(*) AS defect_count, count(DISTINCT vin) AS cars
    FROM cleaned WHERE flag = 1 GROUP BY ALL
)
