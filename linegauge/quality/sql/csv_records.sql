-- Every line's fields, null if it is damaged, beside the fields of its file's header.
WITH split AS (
    SELECT line_id, file_id,
           CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
               THEN list_transform(
                   regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
           END AS fields
    FROM log_csv_lines
)
SELECT *, line_id = first(line_id) OVER by_file AS is_header, first(fields) OVER by_file AS names
FROM split
WINDOW by_file AS (PARTITION BY file_id ORDER BY line_id)
