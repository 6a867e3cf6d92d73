SELECT machine_id, channel_id, (place - 1) // 10 AS block_no,
    min(measured_at) AS started_at,
    max(measured_at) AS ended_at,
    count(*) AS readings,
    avg(voltage) FILTER (is_noise = 0) AS mean_voltage,
    max(voltage) AS peak_voltage,
    sum(is_noise)::BIGINT AS noise,
    sum(is_true_anomaly)::BIGINT AS true_anomalies,
    sum(is_suspect)::BIGINT AS suspects
FROM ($shared/landed_flags)
GROUP BY ALL
