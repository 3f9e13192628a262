SELECT station_id, count(*) AS row_count,
       count(*) FILTER (raw_code IS NULL) AS codes_filled,
       count(*) FILTER (raw_code <> upper(raw_code)) AS codes_recased,
       count(*) FILTER (upper(coalesce(raw_code, 'NONE')) NOT IN (SELECT defect_id FROM defects)) AS codes_unknown,
       count(*) FILTER (raw_seconds < 0) AS signs_repaired,
       count(ts) FILTER (raw_time LIKE '%/%') AS fallback_times,
       count(*) - count(ts) AS missing_times,
       avg(raw_seconds) AS raw_avg_seconds, avg(seconds) AS clean_avg_seconds
FROM cleaned
GROUP BY station_id
