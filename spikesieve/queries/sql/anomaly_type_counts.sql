SELECT anomaly_type, count(*) AS row_count FROM raw_machine_logs GROUP BY ALL ORDER BY 2 DESC
