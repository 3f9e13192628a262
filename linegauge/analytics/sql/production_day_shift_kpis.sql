SELECT (ts - INTERVAL 6 HOUR)::DATE AS production_date, shift_number, count(*) AS inspections,
       count(DISTINCT vin) AS cars, count(DISTINCT vin) FILTER (flag = 1) AS defective_cars,
       defective_cars / nullif(cars, 0) AS car_defect_rate
FROM cleaned WHERE ts IS NOT NULL
GROUP BY 1, 2
