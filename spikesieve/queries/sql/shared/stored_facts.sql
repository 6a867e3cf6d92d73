SELECT * EXCLUDE (updated_at) REPLACE (
    total_raw_points::BIGINT AS total_raw_points,
    is_noise_intercepted::BIGINT AS is_noise_intercepted,
    is_true_anomaly_triggered::BIGINT AS is_true_anomaly_triggered,
    is_fn_suspect_flagged::BIGINT AS is_fn_suspect_flagged)
FROM fct_machine_metrics
