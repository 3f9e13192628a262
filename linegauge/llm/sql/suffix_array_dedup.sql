WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
places AS (SELECT doc_id, content, unnest(generate_series(1, octet_length(content))) AS place FROM texts),
suffixes AS (SELECT doc_id, place, content[place:place + 49] AS head FROM places),
judged AS (
    SELECT doc_id, place, hex(head[1:1]) AS byte,
        octet_length(head) = 50 AND min(doc_id) OVER (PARTITION BY head) < doc_id AS repeats
    FROM suffixes
),
covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
