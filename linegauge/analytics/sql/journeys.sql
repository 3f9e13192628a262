WITH last_zones AS (
    SELECT zone_name FROM cleaned
    WHERE ts IS NOT NULL AND zone_name IS NOT NULL AND vin IN (SELECT vin FROM vehicle)
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC, zone_name DESC) = 1
),
exit_zone AS (SELECT zone_name FROM last_zones GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT c.vin, model, min(ts) AS first_time, max(ts) AS last_time, max(flag) = 1 AS had_defect,
       CASE WHEN c.vin IN ${quality/gauge_bodies} THEN 'gauge_body' WHEN v.vin IS NULL THEN 'unlisted'
            WHEN bool_or(zone_name IN (FROM exit_zone)) THEN 'finished' ELSE 'unfinished' END AS journey
FROM cleaned c LEFT JOIN vehicle v ON v.vin = c.vin
WHERE c.vin IS NOT NULL
GROUP BY c.vin, v.vin, model
