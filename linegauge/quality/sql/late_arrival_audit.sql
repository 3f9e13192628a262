WITH lags AS (
    SELECT station_id, greatest(0, date_diff('second', ts, max(ts) OVER (
        PARTITION BY station_id ORDER BY inspection_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))) AS behind
    FROM cleaned WHERE inspection_id IS NOT NULL AND ts IS NOT NULL
)
SELECT station_id, count(*) AS row_count, count(*) FILTER (behind > 0) AS late_rows,
       count(*) FILTER (behind > 3600) AS over_hour_rows, count(*) FILTER (behind > 86400) AS over_day_rows,
       max(behind) AS max_lag_seconds
FROM lags
GROUP BY station_id
