WITH cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS "position", unnest(names) AS column_name,
           unnest(if(is_header, [], fields)) AS cell
    FROM ${quality/csv_records}
    WHERE len(fields) = len(names)
)
SELECT file_id, "position", column_name, count(cell) AS value_count,
       CASE
           WHEN count(cell) = 0 THEN 'string'
           WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(try_cast(cell AS INT)) = count(cell) THEN 'int'
           WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
               THEN 'bigint'
           WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
               AND count(try_strptime(cell, '%Y-%m-%dT%H:%M:%S')) = count(cell) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       coalesce(column_name || ' ' || inferred_type = [
           'inspection_id bigint', 'vin string', 'station_id string', 'defect_id string', 'timestamp string',
           'inspection_duration_seconds int']["position"], false) AS as_expected
FROM cells
GROUP BY file_id, "position", column_name
