WITH listed AS (SELECT DISTINCT vin FROM vehicles WHERE vin IS NOT NULL),
unlisted AS (
    SELECT vin, upper(trim(vin, ' ')) AS text, regexp_replace(text, '[^A-Z0-9]', '_', 'g') AS readable, row_count
    FROM (SELECT vin, count(*) AS row_count FROM inspection_logs WHERE vin IS NOT NULL GROUP BY vin)
    WHERE vin NOT IN (FROM listed)
),
readings AS (
    SELECT vin, unnest(CASE
        WHEN length(text) > 17
            THEN [part FOR part IN [readable[n:n + 16] FOR n IN range(1, length(text) - 15)] IF NOT contains(part, '_')]
        ELSE [lpad(readable, 17, '_'), rpad(readable, 17, '_')]
    END) AS pattern
    FROM unlisted
),
fits AS (
    SELECT r.vin, count(DISTINCT l.vin) AS cars, min(l.vin) AS car
    FROM (FROM readings WHERE regexp_matches(pattern, '[A-Z0-9]')) r
    JOIN (FROM listed WHERE regexp_full_match(vin, '[A-Z0-9]{17}')) l ON l.vin LIKE r.pattern
    GROUP BY r.vin
)
SELECT vin AS logged_vin, row_count,
       CASE WHEN length(text) > 17 THEN 'extra_text' WHEN length(text) < 17 THEN 'cut_short'
            WHEN contains(readable, '_') THEN 'garbled' WHEN text <> vin THEN 'case_or_padding'
            ELSE 'none' END AS damage,
       CASE WHEN cars = 1 THEN 'repaired' WHEN cars > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome,
       CASE WHEN cars = 1 THEN car END AS repaired_vin
FROM unlisted LEFT JOIN fits USING (vin)
