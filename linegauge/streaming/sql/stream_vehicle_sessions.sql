WITH marked AS (
    SELECT vin, ts, flag, date_diff('second', lag(ts) OVER (PARTITION BY vin ORDER BY ts), ts) > 7200 AS opens
    FROM cleaned WHERE vin IS NOT NULL AND ts IS NOT NULL
)
SELECT vin, min(ts) AS session_start, max(ts) AS session_end, count(*) AS inspections,
       sum(flag)::BIGINT AS defective
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vin ORDER BY ts) AS run FROM marked)
GROUP BY vin, run
