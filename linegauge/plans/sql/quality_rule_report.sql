SELECT r.rule, column_name, count(c.rule) AS rows_total, count(*) FILTER (ok) AS rows_ok,
       rows_total = rows_ok AS passed
FROM (VALUES ('vin_complete', 'vin'), ('vin_length', 'vin'), ('timestamp_complete', 'timestamp'),
             ('duration_nonnegative', 'inspection_duration_seconds')) r(rule, column_name)
LEFT JOIN ${quality/rule_checks} c ON c.rule = r.rule
GROUP BY 1, 2
