WITH flagged AS ($shared/landed_flags)
SELECT s.log_id, s.machine_id, s.channel_id, s.measured_at, a.log_id AS anomaly_log_id,
    epoch_us(a.measured_at) - epoch_us(s.measured_at) AS lead_us,
    a.place - s.place AS lead_readings
FROM (SELECT * FROM flagged WHERE is_suspect = 1) s
ASOF LEFT JOIN (SELECT * FROM flagged WHERE is_true_anomaly = 1) a
    ON s.machine_id = a.machine_id AND s.channel_id = a.channel_id AND s.place < a.place
