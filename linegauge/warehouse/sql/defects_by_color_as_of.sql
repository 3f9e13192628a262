WITH painted AS (
    SELECT v.color AS original, severity_level,
           (SELECT [r.color] FROM vehicle_revisions r WHERE r.vin = c.vin AND r.changed_at <= c.ts
            ORDER BY r.changed_at DESC, r.revision_id DESC LIMIT 1) AS revised
    FROM cleaned c LEFT JOIN vehicle v ON v.vin = c.vin
    WHERE flag = 1 AND ts IS NOT NULL
)
SELECT if(revised IS NULL, original, revised[1]) AS color, coalesce(severity_level, 'UNKNOWN') AS severity_level,
       count(*) AS defect_count,
       count(*) FILTER (revised IS NOT NULL AND revised[1] IS DISTINCT FROM original) AS recolored_count
FROM painted
GROUP BY ALL
