WITH counts AS (
    SELECT file_id, count(*) - count(reason) AS loaded, count(reason) AS rejected
    FROM ($shared/parsed_lines)
    GROUP BY file_id
)
SELECT file_id, file_name, announced_rows,
    ifnull(loaded, 0) AS loaded_rows,
    ifnull(rejected, 0) AS rejected_rows,
    ceil(loaded_rows / 20000)::BIGINT AS chunks,
    CASE WHEN file_id NOT IN (SELECT file_id FROM log_file_lines) THEN 'missing'
        WHEN announced_rows IS NULL THEN 'uncounted'
        WHEN loaded_rows + rejected_rows < announced_rows THEN 'short'
        WHEN loaded_rows + rejected_rows > announced_rows THEN 'long'
        ELSE 'complete'
    END AS status
FROM (SELECT file_id FROM log_files UNION SELECT file_id FROM log_file_lines)
LEFT JOIN log_files USING (file_id)
LEFT JOIN counts USING (file_id)
