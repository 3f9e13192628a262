WITH cells AS (
    SELECT 'inspection_logs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM inspection_logs)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'vehicles', * FROM vehicles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stations', * FROM stations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'defects', * FROM defects UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0 FROM information_schema.columns
    WHERE table_name IN ('inspection_logs', 'vehicles', 'stations', 'defects')
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(n) FILTER (cell IS NULL)::BIGINT AS null_count,
       count(cell) AS distinct_count, min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
