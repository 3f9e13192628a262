SELECT vin, model, "trim", color, revision_id, changed_at
FROM (FROM vehicle UNION ALL BY NAME FROM vehicle_revisions WHERE vin IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY changed_at DESC NULLS LAST, revision_id DESC) = 1
