SELECT machine_id, window_timestamp::DATE AS work_date,
    sum(total_raw_points)::BIGINT AS points,
    if(points > 0, sum(is_noise_intercepted) / points, NULL) AS noise_rate,
    if(points > 0, sum(is_true_anomaly_triggered) / points, NULL) AS anomaly_rate,
    if(points > 0, sum(is_fn_suspect_flagged) / points, NULL) AS suspect_rate,
    100 / (1 + 10 * noise_rate + 500 * anomaly_rate + 50 * suspect_rate) AS health_score
FROM fct_machine_metrics
GROUP BY 1, 2
