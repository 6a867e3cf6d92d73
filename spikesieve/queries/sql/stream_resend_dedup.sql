SELECT $shared/log_fields FROM raw_machine_logs
UNION
SELECT $shared/log_fields FROM late_machine_logs
