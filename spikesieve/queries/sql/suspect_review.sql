SELECT view_id, metric_pk, window_timestamp, machine_id, channel_id, lot_id, avg_voltage,
    avg_temperature, is_fn_suspect_flagged
FROM ($fact_filtered)
WHERE is_fn_suspect_flagged > 0
