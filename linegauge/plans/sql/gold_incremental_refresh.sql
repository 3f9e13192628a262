WITH cleaned AS (FROM corrected)
FROM ${plans/daily_totals}
UNION ALL
SELECT 'dim_date', date_key, count(*), NULL, NULL FROM ${warehouse/dim_date} GROUP BY date_key
