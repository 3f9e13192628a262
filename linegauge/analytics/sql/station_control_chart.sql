WITH charted AS (
    SELECT *, all_defects / all_rows AS center, defective * all_rows - all_defects * inspections AS excess,
           excess > 0 AND excess * excess > 9 * inspections * all_defects * (all_rows - all_defects)
               AS out_of_control
    FROM (
        SELECT *, sum(defective) OVER (PARTITION BY station_id) AS all_defects,
               sum(inspections) OVER (PARTITION BY station_id) AS all_rows
        FROM ${analytics/station_days}
    )
),
runs AS (SELECT *, sum((NOT out_of_control)::INT) OVER (PARTITION BY station_id ORDER BY "day") AS run FROM charted)
SELECT station_id, "day", inspections, defective / inspections AS defect_rate, center,
       center + 3 * sqrt(center * (1 - center) / inspections) AS upper_limit, out_of_control,
       sum(out_of_control::INT) OVER (PARTITION BY station_id, run ORDER BY "day")::INT AS streak
FROM runs
