SELECT table_name, date_key, count(*) AS row_count, sum(defects)::BIGINT AS defect_total,
       sum(seconds)::DOUBLE AS seconds_total
FROM (
    SELECT 'fact_inspections' AS table_name, date_key, flag AS defects, seconds FROM cleaned
    UNION ALL
    SELECT 'agg_daily_defects_by_model', date_key, total_defects, NULL FROM ${warehouse/agg_daily_defects_by_model}
    UNION ALL
    SELECT 'agg_station_bottlenecks', date_key, NULL, avg_inspection_time FROM ${warehouse/agg_station_bottlenecks}
    UNION ALL
    SELECT 'agg_quality_by_color', date_key, defect_count, NULL FROM ${warehouse/agg_quality_by_color}
    UNION ALL
    SELECT 'agg_shift_performance', date_key, total_defective_cars, avg_processing_time_sec
    FROM ${warehouse/agg_shift_performance}
)
GROUP BY ALL
