WITH hours AS (
    SELECT zone_name, station_id, date_trunc('hour', ts) AS hour, count(*) AS n
    FROM cleaned WHERE ts IS NOT NULL AND zone_name IS NOT NULL GROUP BY ALL
),
pauses AS (
    SELECT station_id, zone_name, hour + INTERVAL 1 HOUR AS silent_from,
           lead(hour) OVER (PARTITION BY station_id ORDER BY hour) AS silent_until,
           sum(n) OVER (PARTITION BY station_id) AS own, sum(n) OVER (PARTITION BY zone_name) AS whole_zone
    FROM hours
)
SELECT p.station_id, p.zone_name, silent_from, silent_until, sum(n)::BIGINT AS zone_reports,
       (sum(n) * own)::DOUBLE / (whole_zone - own) AS expected_reports,
       own * pow((whole_zone - own) / whole_zone, sum(n)) AS by_chance, by_chance < 0.001 AS is_alarm
FROM pauses p
JOIN hours h ON h.zone_name = p.zone_name AND hour >= silent_from AND hour < coalesce(silent_until, 'infinity')
GROUP BY p.station_id, p.zone_name, silent_from, silent_until, own, whole_zone
HAVING by_chance < 0.5
