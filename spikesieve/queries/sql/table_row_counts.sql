SELECT 'raw_machine_logs' AS table_name, count(*) AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE raw_machine_logs)) AS column_count
FROM raw_machine_logs
UNION ALL
SELECT 'fct_machine_metrics', count(*), (SELECT count(*)::INT FROM (DESCRIBE fct_machine_metrics))
FROM fct_machine_metrics
