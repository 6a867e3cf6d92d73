WITH flagged AS ($shared/landed_flags),
medians AS (
    SELECT machine_id, channel_id, median(current_amps) AS amps, median(temperature) AS degrees,
        median(test_duration_ms::DOUBLE) AS duration
    FROM flagged
    GROUP BY ALL
)
SELECT log_id, machine_id, channel_id,
    round(current_amps / nullif(amps, 0), 6) AS current_ratio,
    round(temperature / nullif(degrees, 0), 6) AS temperature_ratio,
    round(test_duration_ms / nullif(duration, 0), 6) AS duration_ratio,
    (sustained AND current_ratio > 1.25 AND temperature_ratio > 1.25 AND duration_ratio > 1.25)
        IS TRUE AS corroborated,
    is_true_anomaly
FROM flagged JOIN medians USING (machine_id, channel_id)
WHERE voltage > 8
