WITH flagged AS ($shared/landed_flags),
wanted AS (
    SELECT log_id AS anomaly_log_id, machine_id, channel_id, place AS centre,
        unnest(range(-10, 11))::INT AS rel_position
    FROM flagged
    WHERE is_true_anomaly = 1
)
SELECT anomaly_log_id, rel_position, log_id, measured_at, wafer_id_unit_id, voltage, current_amps,
    temperature, error_code
FROM (SELECT *, centre + rel_position AS place FROM wanted)
JOIN flagged USING (machine_id, channel_id, place)
