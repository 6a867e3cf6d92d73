SELECT window_timestamp, machine_id, channel_id, lot_id, is_noise_intercepted, avg_voltage,
    max_voltage
FROM ($shared/stored_facts)
WHERE is_noise_intercepted > 0
ORDER BY window_timestamp
