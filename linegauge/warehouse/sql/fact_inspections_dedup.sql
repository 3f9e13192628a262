SELECT * FROM ${warehouse/fact_inspections}
QUALIFY inspection_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY inspection_id
    ORDER BY vin NULLS LAST, station_id NULLS LAST, defect_id, date_key NULLS LAST, shift_number,
             inspection_duration_seconds NULLS LAST)
