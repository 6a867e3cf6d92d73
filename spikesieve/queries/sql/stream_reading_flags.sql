WITH late AS (
    SELECT * FROM ($shared/landed_readings) WHERE received_at > measured_at + INTERVAL 10 MINUTES
), logs AS (SELECT * FROM raw_machine_logs ANTI JOIN late USING (log_id))
SELECT log_id, machine_id, channel_id, measured_at, false AS is_late, is_noise, is_true_anomaly,
    is_suspect
FROM ($shared/flags)
UNION ALL
SELECT log_id, machine_id, channel_id, measured_at, true, NULL, NULL, NULL FROM late
