WITH items AS (SELECT row_number() OVER (ORDER BY item_id, text) AS id, item_id::VARCHAR AS item_id, text FROM benchmark),
lowered AS (
    SELECT is_item, id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM (SELECT true AS is_item, id, text FROM items UNION ALL SELECT false, doc_id, text FROM documents)
),
texts AS (
    SELECT is_item, id, regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered
),
places AS (
    SELECT is_item, id, least(len(words), 13) AS width, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
suffixes AS (
    SELECT *,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS head
    FROM places
),
item_windows AS (SELECT id, place, width, head[:width] AS phrase FROM suffixes WHERE is_item AND len(head) >= width),
document_windows AS (
    SELECT id, place, head[:widths.width] AS phrase
    FROM suffixes JOIN (SELECT DISTINCT width FROM item_windows) widths ON len(head) >= widths.width
    WHERE NOT is_item
),
hits AS (
    SELECT d.id AS doc_id, d.place, i.id, i.width, d.place - i.place AS shift
    FROM document_windows d JOIN item_windows i USING (phrase)
),
hit_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit
    FROM (SELECT doc_id, unnest(range(place, place + width)) AS covered FROM hits)
    GROUP BY doc_id
),
hit_items AS (
    SELECT doc_id, count(item_id) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT DISTINCT doc_id, item_id FROM hits JOIN items USING (id))
    GROUP BY doc_id
),
-- Hits that follow each other in both the document and the item are one verbatim match.
matches AS (
    SELECT doc_id, width + count(*) - 1 AS n_words
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, id, shift ORDER BY place) AS run FROM hits)
    GROUP BY doc_id, id, width, shift, run
),
counted AS (SELECT id AS doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
SELECT doc_id,
    n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hit_words.n_hit >= n_words, false) AS contaminated,
    coalesce((SELECT max(m.n_words) FROM matches m WHERE m.doc_id = counted.doc_id), 0) AS longest_match_words
FROM counted LEFT JOIN hit_words USING (doc_id) LEFT JOIN hit_items USING (doc_id)
