WITH due AS (
    SELECT vin, model, unnest((SELECT list(DISTINCT zone_name) FROM stations WHERE zone_name IS NOT NULL)) AS zone_name
    FROM vehicle
)
SELECT model, zone_name, count(*) AS cars, count(seen) AS inspected_cars, count(*) - count(seen) AS missed_cars,
       count(seen) / count(*) AS coverage
FROM due LEFT JOIN (SELECT DISTINCT vin, zone_name, true AS seen FROM cleaned) USING (vin, zone_name)
GROUP BY ALL
