SELECT station_id, ts::DATE AS "day", count(*) AS inspections, sum(flag)::BIGINT AS defective
FROM cleaned WHERE ts IS NOT NULL
GROUP BY ALL
