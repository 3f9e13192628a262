WITH cleaned AS (
    SELECT f.*, is_defective_flag AS flag, inspection_duration_seconds AS seconds, severity_level, zone_name,
           s.station_id AS listed_station
    FROM ${warehouse/fact_inspections_dedup} f
    LEFT JOIN defects d ON d.defect_id = f.defect_id
    LEFT JOIN stations s ON s.station_id = f.station_id
)
FROM ${plans/daily_totals}
