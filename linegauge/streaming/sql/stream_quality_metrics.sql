SELECT station_id, rule, count(*) AS rows_total, count(*) FILTER (ok) AS rows_ok, rows_total = rows_ok AS passed
FROM ${quality/rule_checks}
GROUP BY 1, 2
