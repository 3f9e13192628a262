SELECT date_key, shift_number, count(*) AS inspections, sum(flag)::BIGINT AS defective, avg(flag) AS defect_rate,
       min(day_rate) AS day_defect_rate
FROM (SELECT *, avg(flag) OVER (PARTITION BY date_key) AS day_rate FROM cleaned)
GROUP BY ALL
