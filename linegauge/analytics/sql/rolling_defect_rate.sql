SELECT a.*,
       sum(b.defective) FILTER (a.day - b.day < 7) / sum(b.inspections) FILTER (a.day - b.day < 7) AS rate_7d,
       sum(b.defective) FILTER (a.day - b.day >= 7) / sum(b.inspections) FILTER (a.day - b.day >= 7)
           AS previous_rate_7d
FROM ${analytics/station_days} a
JOIN ${analytics/station_days} b ON a.station_id IS NOT DISTINCT FROM b.station_id AND a.day - b.day BETWEEN 0 AND 13
GROUP BY ALL
