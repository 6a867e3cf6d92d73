SELECT machine_id,
    sum(total_raw_points)::BIGINT AS total_raw_points,
    sum(is_noise_intercepted)::BIGINT AS noise_intercepted,
    sum(is_true_anomaly_triggered)::BIGINT AS true_anomaly_triggered,
    sum(is_fn_suspect_flagged)::BIGINT AS fn_suspect_flagged,
    ($shared/mean_of_means) AS avg_clean_voltage
FROM fct_machine_metrics
GROUP BY 1
ORDER BY 1
