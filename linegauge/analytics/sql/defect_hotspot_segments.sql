WITH factors AS (
    SELECT flag, ['station_id', 'model', 'color', 'shift_number'] AS names,
           [station_id, model, color, shift_number::VARCHAR] AS labels,
           sum(flag) OVER () AS all_defects, count(*) OVER () AS all_rows
    FROM cleaned LEFT JOIN vehicle USING (vin)
)
SELECT names[a] AS factor_a, labels[a] AS value_a, names[b] AS factor_b, labels[b] AS value_b,
       count(*) AS inspections, sum(flag)::BIGINT AS defective, avg(flag) * all_rows / all_defects AS lift
FROM (SELECT *, unnest([1, 1, 1, 2, 2, 3]) AS a, unnest([2, 3, 4, 3, 4, 4]) AS b FROM factors)
WHERE labels[a] IS NOT NULL AND labels[b] IS NOT NULL AND all_defects > 0
GROUP BY 1, 2, 3, 4, all_defects, all_rows
HAVING count(*) >= 30 AND sum(flag) * all_rows >= 2 * count(*) * all_defects
