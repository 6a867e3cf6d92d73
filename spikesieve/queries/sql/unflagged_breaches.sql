SELECT log_id, machine_id, channel_id, measured_at, voltage, abs(z_score) AS z_size, anomaly_type,
    CASE WHEN spike THEN 'unknown_neighbour'
        WHEN list_max(array_pop_back(volts)) >= 7 THEN 'masked'
        WHEN list_count(volts) < 11 THEN 'short_frame'
        ELSE 'restless_frame'
    END AS cause
FROM ($shared/landed_flags)
WHERE voltage > 8 AND is_noise + is_true_anomaly = 0
