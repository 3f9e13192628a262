WITH spans AS (
    SELECT DISTINCT station_id, vin, ts::DATE AS "day", epoch(ts)::BIGINT AS began, epoch(ts)::BIGINT + seconds AS ended
    FROM cleaned WHERE station_id IS NOT NULL AND ts IS NOT NULL AND seconds > 0
),
at_start AS (
    SELECT a.*, count(*) FILTER (b.ended > a.began) AS running,
           greatest(0, a.began - max(b.ended) FILTER (b.began < a.began)) AS pause
    FROM spans a JOIN spans b ON a.station_id = b.station_id AND a.day = b.day AND b.began <= a.began
    GROUP BY 1, 2, 3, 4, 5
),
covered AS (
    SELECT *, greatest(0, ended - greatest(began, max(ended) OVER (
        PARTITION BY station_id, "day" ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS added
    FROM at_start
)
SELECT station_id, "day", count(*) AS inspections, sum(added)::BIGINT AS busy_seconds,
       max(pause) AS longest_idle_seconds, max(running) AS peak_concurrent
FROM covered
GROUP BY ALL
