SELECT station_id, count(*) AS cars, count(*) FILTER (at_first = 0) AS first_pass_cars,
       count(*) FILTER (at_last = 0) AS final_pass_cars,
       avg(1 - at_first) AS first_pass_yield, avg(1 - at_last) AS final_yield
FROM (
    SELECT station_id, vin, first(flag ORDER BY ts, flag DESC) AS at_first,
           first(flag ORDER BY ts DESC, flag DESC) AS at_last
    FROM visits GROUP BY ALL
)
GROUP BY station_id
