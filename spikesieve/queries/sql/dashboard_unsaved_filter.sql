WITH choice AS (
    SELECT machine_id, lot_id FROM fct_machine_metrics
    WHERE is_true_anomaly_triggered > 0 AND lot_id IS NOT NULL
    ORDER BY window_timestamp DESC, metric_pk LIMIT 1
), sections AS (
    SELECT page, unnest(['trend', 'alert', 'suspect']) AS section, metric_pk, window_timestamp,
        f.machine_id, test_station, channel_id, f.lot_id, avg_voltage, max_voltage, avg_temperature,
        unnest([NULL, is_true_anomaly_triggered, is_fn_suspect_flagged])::BIGINT AS flagged_readings
    FROM (SELECT unnest(['machine', 'lot', 'both']) AS page, * FROM choice) c
    JOIN fct_machine_metrics f ON (page = 'lot' OR f.machine_id = c.machine_id)
        AND (page = 'machine' OR f.lot_id = c.lot_id)
)
SELECT * FROM sections WHERE section = 'trend' OR flagged_readings > 0
