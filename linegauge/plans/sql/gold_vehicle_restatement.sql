WITH revised AS (
    SELECT vin, model, "trim", color FROM vehicle_revisions
    WHERE vin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY changed_at DESC, revision_id DESC) = 1
),
restated AS (FROM vehicles ANTI JOIN revised USING (vin) UNION ALL FROM revised)
SELECT attribute, date_key, "value",
       coalesce(sum(figure) FILTER (NOT is_after), 0)::BIGINT AS defects_before,
       coalesce(sum(figure) FILTER (is_after), 0)::BIGINT AS defects_after
FROM (
    SELECT *, false AS is_after FROM ${plans/daily_defects_by_attribute}
    UNION ALL
    (WITH vehicles AS (FROM restated) SELECT *, true FROM ${plans/daily_defects_by_attribute})
)
GROUP BY ALL
