WITH cells AS (
    SELECT zone_name, color, count(*) AS inspections, sum(flag)::BIGINT AS defective, avg(flag) AS defect_rate
    FROM cleaned LEFT JOIN vehicle USING (vin) GROUP BY ALL
)
SELECT *, defect_rate / (
    SELECT nullif(sum(b.defective), 0) / sum(b.inspections) FROM cells b
    WHERE b.zone_name IS NOT DISTINCT FROM a.zone_name AND b.color IS DISTINCT FROM a.color) AS relative_risk
FROM cells a
