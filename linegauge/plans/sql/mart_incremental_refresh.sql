WITH cleaned AS (FROM corrected)
FROM ${warehouse/agg_station_bottlenecks}
