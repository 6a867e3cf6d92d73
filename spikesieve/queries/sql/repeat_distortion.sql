WITH logs AS (
    SELECT * FROM raw_machine_logs
    QUALIFY log_id = min(log_id) OVER (PARTITION BY $shared/log_fields)
), distinct_counts AS (
    SELECT machine_id, count(*) AS distinct_readings, sum(is_noise)::BIGINT AS distinct_noise,
        sum(is_true_anomaly)::BIGINT AS distinct_true_anomalies,
        sum(is_suspect)::BIGINT AS distinct_suspects
    FROM ($shared/flags)
    GROUP BY machine_id
)
SELECT * EXCLUDE (above_limit, unflagged)
FROM ($static_threshold_comparison) JOIN distinct_counts USING (machine_id)
