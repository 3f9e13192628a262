WITH named AS (
    SELECT line_id, file_id, len(fields) = len(names) AS fits,
           fields[list_position(names, 'inspection_id')] AS id,
           fields[list_position(names, 'vin')] AS vin,
           fields[list_position(names, 'station_id')] AS station_id,
           fields[list_position(names, 'defect_id')] AS defect_id,
           fields[list_position(names, 'timestamp')] AS sent,
           fields[list_position(names, 'inspection_duration_seconds')] AS seconds
    FROM ${quality/csv_records}
    WHERE NOT is_header
),
checked AS (
    SELECT *, CASE
        WHEN fits IS NOT TRUE THEN 'malformed'
        WHEN NOT regexp_full_match(id, '-?[0-9]+') OR (id <> '' AND try_cast(id AS BIGINT) IS NULL)
            THEN 'bad_number'
        WHEN NOT regexp_full_match(seconds, '-?[0-9]+') OR (seconds <> '' AND try_cast(seconds AS INT) IS NULL)
            THEN 'bad_number'
        ELSE 'ok'
    END AS status
    FROM named
)
SELECT line_id, file_id, status, id::BIGINT AS inspection_id, vin, station_id, defect_id, sent AS "timestamp",
       seconds::INT AS inspection_duration_seconds
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, file_id, status FROM checked WHERE status <> 'ok'
