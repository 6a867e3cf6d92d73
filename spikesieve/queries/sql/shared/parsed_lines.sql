-- Each data line of the delivery with its fields "f", and the reason if it cannot land.
WITH split AS (
    SELECT DISTINCT *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields
    FROM log_file_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'timestamp,')
), unquoted AS (
    SELECT *,
        [if(v IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, v)
            FOR v IN [if(r LIKE '"%"', replace(r[2:-2], '""', '"'), r) FOR r IN raw_fields]] AS f
    FROM split
)
SELECT *,
    CASE WHEN len(f) <> 13 OR length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1
            THEN 'bad_fields'
        WHEN NOT list_bool_and(
                [regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR v IN f[7:9]])
            OR NOT regexp_full_match(f[10], '[+-]?\d+')
            OR (f[10] IS NOT NULL AND TRY_CAST(f[10] AS BIGINT) IS NULL)
            THEN 'bad_number'
    END AS reason
FROM unquoted
