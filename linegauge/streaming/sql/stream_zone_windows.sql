SELECT zone_name, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start,
       count(*) AS inspections, sum(flag)::BIGINT AS defective, avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM cleaned WHERE ts IS NOT NULL)
GROUP BY ALL
