SELECT model, "trim",
       count(*) FILTER (flag = 0) AS clean,
       count(*) FILTER (flag = 1 AND severity_level = 'CRITICAL') AS critical,
       count(*) FILTER (flag = 1 AND severity_level = 'MINOR') AS minor,
       count(*) FILTER (flag = 1 AND severity_level IS NULL) AS "unknown",
       count(*) FILTER (flag = 1 AND severity_level NOT IN ('CRITICAL', 'MINOR')) AS other,
       count(DISTINCT vin) AS cars, 100 * sum(flag) / nullif(cars, 0) AS defects_per_100
FROM cleaned LEFT JOIN vehicle USING (vin)
GROUP BY 1, 2
