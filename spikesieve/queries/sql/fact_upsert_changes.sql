SELECT metric_pk, n.window_timestamp, n.machine_id,
    CASE WHEN s.total_raw_points IS NULL THEN 'insert'
        WHEN (n.avg_voltage, n.max_voltage, n.avg_current, n.avg_temperature,
                n.is_noise_intercepted, n.is_true_anomaly_triggered, n.is_fn_suspect_flagged)
            IS DISTINCT FROM (s.avg_voltage, s.max_voltage, s.avg_current, s.avg_temperature,
                s.is_noise_intercepted, s.is_true_anomaly_triggered, s.is_fn_suspect_flagged)
            THEN 'update'
        ELSE 'same'
    END AS change_kind,
    n.total_raw_points AS new_points,
    s.total_raw_points AS stored_points,
    CASE sign(n.is_true_anomaly_triggered) - sign(ifnull(s.is_true_anomaly_triggered, 0))
        WHEN 1 THEN 'raised' WHEN -1 THEN 'withdrawn'
    END AS alert_change
FROM ($minute_fact_build) n LEFT JOIN ($shared/stored_facts) s USING (metric_pk)
