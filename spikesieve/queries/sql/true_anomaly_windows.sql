SELECT * EXCLUDE (avg_current, total_raw_points, is_noise_intercepted, is_fn_suspect_flagged)
FROM ($fact_read)
WHERE is_true_anomaly_triggered > 0
ORDER BY window_timestamp
