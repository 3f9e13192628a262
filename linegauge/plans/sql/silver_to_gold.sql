SELECT 'dim_vehicle' AS table_name, 'vin,model,trim,color' AS column_names, count(*) AS row_count,
       NULL::BIGINT AS defect_total
FROM vehicles
UNION ALL
SELECT 'dim_station', 'station_id,zone_name,inspection_type', count(*), NULL FROM stations
UNION ALL
SELECT 'dim_defect', 'defect_id,severity_level', count(*), NULL FROM defects
UNION ALL
SELECT 'dim_date', 'date_key,year,month,day,shift_number', count(*), NULL FROM ${warehouse/dim_date}
UNION ALL
SELECT 'fact_inspections',
       'inspection_id,vin,station_id,defect_id,date_key,shift_number,inspection_duration_seconds,is_defective_flag',
       count(*), count(*) FILTER (flag = 1)
FROM cleaned
UNION ALL
SELECT 'agg_daily_defects_by_model', 'date_key,model,critical_defects,minor_defects,unknown_defects,total_defects',
       count(*), coalesce(sum(total_defects), 0)::BIGINT
FROM ${warehouse/agg_daily_defects_by_model}
UNION ALL
SELECT 'agg_station_bottlenecks',
       'date_key,station_id,zone_name,shift_number,avg_inspection_time,min_inspection_time,max_inspection_time',
       count(*), NULL
FROM ${warehouse/agg_station_bottlenecks}
UNION ALL
SELECT 'agg_quality_by_color', 'date_key,color,severity_level,defect_count',
       count(*), coalesce(sum(defect_count), 0)::BIGINT
FROM ${warehouse/agg_quality_by_color}
UNION ALL
SELECT 'agg_shift_performance',
       'date_key,shift_number,total_cars_inspected,total_defective_cars,avg_processing_time_sec',
       count(*), coalesce(sum(total_defective_cars), 0)::BIGINT
FROM ${warehouse/agg_shift_performance}
