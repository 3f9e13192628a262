CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match("timestamp", '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S')
END
