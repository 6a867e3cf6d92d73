SELECT * FROM raw_machine_logs ORDER BY log_id LIMIT 10
