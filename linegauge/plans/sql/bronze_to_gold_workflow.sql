SELECT date_key // 100 AS month_key, shift_number, count(*) AS days,
       sum(total_cars_inspected)::BIGINT AS total_cars_inspected,
       sum(total_defective_cars)::BIGINT AS total_defective_cars
FROM ${warehouse/agg_shift_performance}
GROUP BY ALL
