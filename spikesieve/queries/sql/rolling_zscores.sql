SELECT log_id, machine_id, channel_id, measured_at, voltage, rolling_avg, rolling_std,
    round(z_score, 6) AS z_score, prev_volt, next_volt
FROM ($shared/landed_flags)
