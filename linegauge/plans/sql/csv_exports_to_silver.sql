SELECT *, NULL::BIGINT AS file_id, NULL::BIGINT AS line_id FROM ${warehouse/silver_inspection_logs}
UNION ALL
SELECT inspection_id, vin, station_id, coalesce(d.defect_id, 'UNKNOWN'), abs(inspection_duration_seconds::BIGINT),
       ${warehouse/parsed_time}, file_id, line_id
FROM ${plans/bronze_csv_ingest} r
LEFT JOIN defects d ON d.defect_id = upper(coalesce(r.defect_id, 'NONE'))
WHERE status = 'ok'
