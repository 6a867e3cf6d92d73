SELECT machine_id, channel_id, window_timestamp,
    count(*) AS readings,
    count(*) - count(voltage) AS no_voltage,
    count(*) FILTER (voltage > 8) AS above_limit,
    sum(is_suspect)::BIGINT AS suspects,
    avg(voltage) AS mean_voltage,
    max(voltage) AS peak_voltage
FROM ($shared/landed_flags)
GROUP BY ALL
