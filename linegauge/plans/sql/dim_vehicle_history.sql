WITH states AS (
    SELECT * FROM (FROM vehicle UNION ALL BY NAME FROM vehicle_revisions WHERE vin IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY vin, changed_at ORDER BY revision_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY [model, "trim", color] IS DISTINCT FROM
        lag([model, "trim", color]) OVER (PARTITION BY vin ORDER BY changed_at NULLS FIRST)
)
SELECT vin, row_number() OVER life::INT AS version, model, "trim", color, changed_at AS valid_from,
       lead(changed_at) OVER life AS valid_to, lead(changed_at) OVER life IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY vin ORDER BY changed_at NULLS FIRST)
