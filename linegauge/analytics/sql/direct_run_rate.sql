SELECT (last_time - INTERVAL 6 HOUR)::DATE AS production_date, model, journey, count(*) AS cars,
       count(*) FILTER (NOT had_defect) AS direct_run_cars, avg((NOT had_defect)::INT) AS direct_run_rate
FROM ${analytics/journeys}
GROUP BY ALL
