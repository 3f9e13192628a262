WITH minutes AS (
    SELECT date_trunc('minute', ts) AS minute, min(inspection_id) AS first_id
    FROM cleaned WHERE ts IS NOT NULL AND inspection_id IS NOT NULL GROUP BY 1
),
plausible AS (
    FROM minutes
    WINDOW arrival AS (ORDER BY first_id, minute)
    QUALIFY (
        abs(date_diff('minute', lag(minute) OVER arrival, minute)) > 1440
        AND abs(date_diff('minute', minute, lead(minute) OVER arrival)) > 1440
    ) IS NOT TRUE
)
SELECT inspection_id, row_count, estimated_at
FROM (
    SELECT inspection_id, count(*) AS row_count FROM cleaned WHERE ts IS NULL AND inspection_id IS NOT NULL GROUP BY 1
)
ASOF LEFT JOIN (SELECT first_id, max(minute) AS estimated_at FROM plausible GROUP BY 1) ON inspection_id >= first_id
