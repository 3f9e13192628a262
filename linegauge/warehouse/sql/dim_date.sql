SELECT DISTINCT date_key, year(ts)::INT AS "year", month(ts)::INT AS "month", day(ts)::INT AS "day", shift_number
FROM cleaned
