SELECT model, journey, had_defect, cars, sorted[(cars * 50 + 99) // 100] AS p50_seconds,
       sorted[(cars * 90 + 99) // 100] AS p90_seconds
FROM (
    SELECT model, journey, had_defect, count(*) AS cars,
           list_sort(list(date_diff('second', first_time, last_time))) AS sorted
    FROM ${analytics/journeys}
    WHERE first_time IS NOT NULL
    GROUP BY ALL
)
