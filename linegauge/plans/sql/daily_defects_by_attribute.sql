SELECT 'model' AS attribute, date_key, model AS "value", total_defects AS figure
FROM ${warehouse/agg_daily_defects_by_model}
UNION ALL
SELECT 'color', date_key, color, defect_count FROM ${warehouse/agg_quality_by_color}
