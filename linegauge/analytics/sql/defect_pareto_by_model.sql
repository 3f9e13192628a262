SELECT *, row_number() OVER ranked::INT AS "position",
       sum(defect_count) OVER ranked / sum(defect_count) OVER whole AS cumulative_share,
       5 * (sum(defect_count) OVER ranked - defect_count) < 4 * sum(defect_count) OVER whole AS is_vital
FROM (
    SELECT model, defect_id, count(*) AS defect_count
    FROM cleaned LEFT JOIN vehicle USING (vin) WHERE flag = 1 GROUP BY ALL
)
WINDOW whole AS (PARTITION BY model), ranked AS (PARTITION BY model ORDER BY defect_count DESC, defect_id)
