SELECT log_id, machine_id, channel_id, measured_at, voltage, is_noise, is_true_anomaly, is_suspect
FROM ($shared/landed_flags)
