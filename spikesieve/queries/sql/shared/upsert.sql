-- The facts in "earlier" after those in "incoming" were merged into them.
SELECT * FROM earlier WHERE metric_pk NOT IN (SELECT metric_pk FROM incoming)
UNION ALL
SELECT * FROM incoming WHERE metric_pk NOT IN (SELECT metric_pk FROM earlier)
UNION ALL
SELECT metric_pk, e.window_timestamp, e.machine_id, e.test_station, e.channel_id, e.lot_id,
    i.avg_voltage, i.max_voltage, i.avg_current, i.avg_temperature, e.total_raw_points,
    i.is_noise_intercepted, i.is_true_anomaly_triggered, i.is_fn_suspect_flagged, e.data_version
FROM earlier e JOIN incoming i USING (metric_pk)
