WITH stripped AS (
    SELECT *, regexp_replace(regexp_replace(trim(raw_time, ' '), 'Z$', ''), '\.[0-9]+$', '') AS bare FROM cleaned
),
retried AS (
    SELECT coalesce(ts, CASE
        WHEN regexp_full_match(
            bare, '(\d{4}-\d\d-\d\d[T ]|\d\d/\d\d/\d{4} |\d\d\.\d\d\.\d{4} )([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(bare, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%d.%m.%Y %H:%M:%S'])
    END) AS ts
    FROM stripped
)
SELECT date_key, shift_number, count(*) FILTER (NOT afterwards) AS rows_before,
       count(*) FILTER (afterwards) AS rows_after
FROM (
    SELECT date_key, shift_number, false AS afterwards FROM cleaned
    UNION ALL
    SELECT strftime(ts, '%Y%m%d')::INT,
           CASE WHEN hour(ts) BETWEEN 6 AND 13 THEN 1 WHEN hour(ts) BETWEEN 14 AND 21 THEN 2 ELSE 3 END, true
    FROM retried
)
GROUP BY ALL
