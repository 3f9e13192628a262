SELECT station_id, count(*) AS gauge_runs, sum(flag)::BIGINT AS false_alarms, avg(flag) AS false_alarm_rate,
       avg(seconds) AS avg_seconds, stddev_pop(seconds) AS stddev_seconds
FROM (SELECT DISTINCT inspection_id, vin, station_id, ts, flag, seconds FROM cleaned)
WHERE vin IN ${quality/gauge_bodies}
GROUP BY station_id
