SELECT view_id, metric_pk, window_timestamp, machine_id, test_station, channel_id,
    is_true_anomaly_triggered, avg_temperature
FROM ($fact_filtered)
WHERE is_true_anomaly_triggered > 0
