WITH listed AS (
    SELECT 'vehicles' AS master, vin AS id FROM vehicles
    UNION ALL SELECT 'stations', station_id FROM stations
    UNION ALL SELECT 'defects', defect_id FROM defects
),
logged AS (
    SELECT 'vehicles' AS master, vin AS id FROM inspection_logs
    UNION ALL SELECT 'stations', station_id FROM inspection_logs
    UNION ALL SELECT 'defects', upper(coalesce(defect_id, 'NONE')) FROM inspection_logs
),
checked AS (
    SELECT *, (SELECT count(*) FROM listed m WHERE m.master = l.master AND m.id = l.id) AS matches FROM logged l
)
SELECT t.master,
       count(matches) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (matches > 0) AS matched_rows,
       count(id) FILTER (matches = 0) AS orphan_rows,
       count(DISTINCT id) FILTER (matches = 0) AS orphan_keys,
       (SELECT count(u.id) FROM (FROM listed EXCEPT FROM logged) u WHERE u.master = t.master) AS unused_keys,
       coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS extra_rows
FROM (VALUES ('vehicles'), ('stations'), ('defects')) t(master)
LEFT JOIN checked ON checked.master = t.master
GROUP BY t.master
