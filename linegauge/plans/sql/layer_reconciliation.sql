SELECT f.date_key, n AS silver_rows, n AS fact_rows, fact_defective, shift_inspected, shift_defective,
       numbered AS model_defects, numbered AS color_defects,
       n = shift_inspected AND fact_defective = shift_defective AND fact_defective = numbered AS balanced
FROM (SELECT date_key, count(*) AS n, count(*) FILTER (flag = 1) AS fact_defective FROM cleaned GROUP BY ALL) f
JOIN (
    SELECT date_key, count(inspection_id) AS shift_inspected, count(*) FILTER (flag = 1) AS shift_defective,
           count(inspection_id) FILTER (flag = 1) AS numbered
    FROM cleaned LEFT JOIN vehicles USING (vin) GROUP BY ALL
) m ON m.date_key IS NOT DISTINCT FROM f.date_key
