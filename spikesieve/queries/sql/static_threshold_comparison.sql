SELECT machine_id,
    count(*) AS readings,
    count(*) FILTER (voltage > 8) AS above_limit,
    sum(is_noise)::BIGINT AS noise,
    sum(is_true_anomaly)::BIGINT AS true_anomalies,
    count(*) FILTER (voltage > 8 AND is_noise + is_true_anomaly = 0) AS unflagged,
    sum(is_suspect)::BIGINT AS suspects
FROM ($shared/landed_flags)
GROUP BY machine_id
