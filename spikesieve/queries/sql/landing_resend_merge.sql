WITH together AS (
    SELECT * FROM raw_machine_logs
    UNION ALL
    SELECT DISTINCT * FROM late_machine_logs ANTI JOIN raw_machine_logs USING (log_id)
)
SELECT *, count(*) OVER measurement AS copies
FROM together
WINDOW measurement AS (PARTITION BY $shared/log_fields)
QUALIFY log_id = min(log_id) OVER measurement
