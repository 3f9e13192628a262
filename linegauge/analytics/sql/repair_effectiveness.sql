WITH numbered AS (
    SELECT DISTINCT vin, station_id, defect_id, dense_rank() OVER (PARTITION BY vin, station_id ORDER BY ts) AS visit
    FROM visits
),
followed AS (
    SELECT defect_id, vin IN ${quality/gauge_bodies} AS is_gauge_body,
           lag(visit) OVER same_code IS DISTINCT FROM visit - 1 AS is_first,
           visit < max(visit) OVER (PARTITION BY vin, station_id) AS came_back,
           lead(visit) OVER same_code IS NOT DISTINCT FROM visit + 1 AS recurs
    FROM numbered
    WINDOW same_code AS (PARTITION BY vin, station_id, defect_id ORDER BY visit)
)
SELECT defect_id, coalesce(severity_level, 'UNKNOWN') AS severity_level, is_gauge_body,
       count(*) FILTER (is_first) AS findings, count(*) FILTER (is_first AND came_back) AS reinspected,
       count(*) FILTER (is_first AND came_back AND NOT recurs) AS cleared,
       count(*) FILTER (is_first AND recurs) AS recurred, count(*) FILTER (NOT is_first) AS repeat_findings,
       cleared / nullif(reinspected, 0) AS first_fix_rate
FROM followed LEFT JOIN defects USING (defect_id)
WHERE defect_id <> 'NONE'
GROUP BY 1, 2, 3
