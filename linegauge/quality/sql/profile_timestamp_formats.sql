SELECT regexp_replace(raw_time, '[0-9]', '9', 'g') AS shape, count(*) AS row_count, count(ts) AS parsed_rows,
       count(DISTINCT station_id) AS station_count, min(raw_time) FILTER (ts IS NULL) AS unparsed_example
FROM cleaned
GROUP BY ALL
