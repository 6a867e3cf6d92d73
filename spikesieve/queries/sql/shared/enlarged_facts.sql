-- The facts of the landing table together with the late rows that it lacks.
WITH logs AS (
    SELECT * FROM raw_machine_logs
    UNION ALL
    SELECT DISTINCT * FROM late_machine_logs ANTI JOIN raw_machine_logs USING (log_id)
)
SELECT * FROM ($shared/facts)
