WITH contents AS (
    SELECT file_id, count(*) AS line_count, list(line_text ORDER BY line_no) AS texts
    FROM (SELECT DISTINCT * FROM log_file_lines)
    GROUP BY file_id
)
SELECT file_id, line_count,
    min(file_id) OVER (PARTITION BY texts) AS original_file_id,
    file_id <> original_file_id AS is_resend
FROM contents
