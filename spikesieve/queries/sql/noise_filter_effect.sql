SELECT machine_id, channel_id, window_timestamp,
    sum(is_noise)::BIGINT AS noise_readings,
    avg(voltage) AS raw_mean,
    avg(voltage) FILTER (is_noise = 0) AS filtered_mean,
    max(voltage) AS peak_voltage
FROM ($shared/landed_flags)
GROUP BY ALL
HAVING noise_readings > 0
