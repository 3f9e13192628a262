-- The definitions that the statements share: the cleaned log, the corrected log and the vehicle per vin.
WITH reports AS (
    SELECT inspection_id, vin, station_id, defect_id, "timestamp", inspection_duration_seconds,
           NULL::BIGINT AS correction_id
    FROM inspection_logs
    UNION ALL
    SELECT inspection_id, vin, station_id, defect_id, "timestamp", inspection_duration_seconds, correction_id
    FROM inspection_corrections
    WHERE inspection_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY correction_id DESC) = 1
),
parsed AS (
    SELECT inspection_id, vin, station_id, correction_id,
           r.defect_id AS raw_code, "timestamp" AS raw_time, inspection_duration_seconds AS raw_seconds,
           coalesce(d.defect_id, 'UNKNOWN') AS defect_id,
           abs(inspection_duration_seconds::BIGINT) AS seconds,
           ${warehouse/parsed_time} AS ts
    FROM reports r
    LEFT JOIN defects d ON d.defect_id = upper(coalesce(r.defect_id, 'NONE'))
),
described AS (
    SELECT parsed.*, severity_level, zone_name, inspection_type, s.station_id AS listed_station,
           strftime(ts, '%Y%m%d')::INT AS date_key,
           CASE WHEN hour(ts) BETWEEN 6 AND 13 THEN 1 WHEN hour(ts) BETWEEN 14 AND 21 THEN 2 ELSE 3 END
               AS shift_number,
           (parsed.defect_id <> 'NONE')::INT AS flag
    FROM parsed
    LEFT JOIN defects d ON d.defect_id = parsed.defect_id
    LEFT JOIN stations s ON s.station_id = parsed.station_id
),
cleaned AS (SELECT * FROM described WHERE correction_id IS NULL),
latest AS (SELECT * FROM described WHERE correction_id IS NOT NULL),
corrected AS (
    SELECT * FROM cleaned c WHERE NOT EXISTS (FROM latest l WHERE l.inspection_id = c.inspection_id)
    UNION ALL
    SELECT * FROM latest
),
visits AS (SELECT * FROM cleaned WHERE vin IS NOT NULL AND station_id IS NOT NULL AND ts IS NOT NULL),
vehicle AS (
    SELECT * FROM vehicles
    WHERE vin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vin ORDER BY model NULLS LAST, "trim" NULLS LAST, color NULLS LAST) = 1
)
