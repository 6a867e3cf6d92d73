SELECT grain, date_trunc(grain, window_timestamp)::TIMESTAMP AS period_start, machine_id,
    channel_id,
    count(*) AS fact_rows,
    ($shared/mean_of_means) AS avg_voltage,
    max(max_voltage) AS max_voltage,
    sum(total_raw_points)::BIGINT AS total_raw_points,
    sum(is_noise_intercepted)::BIGINT AS is_noise_intercepted,
    sum(is_true_anomaly_triggered)::BIGINT AS is_true_anomaly_triggered,
    sum(is_fn_suspect_flagged)::BIGINT AS is_fn_suspect_flagged
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM fct_machine_metrics)
GROUP BY 1, 2, 3, 4
