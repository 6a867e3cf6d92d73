-- The minute groups of "flagged", with the reason for quarantine if there is one.
WITH exact AS (
    SELECT *,
        voltage::VARCHAR::DECIMAL(30, 12) AS volts_exact,
        if(is_noise = 0, volts_exact, NULL) AS kept_exact,
        current_amps::VARCHAR::DECIMAL(30, 12) AS amps_exact,
        temperature::VARCHAR::DECIMAL(30, 12) AS degrees_exact
    FROM flagged
), grouped AS (
    SELECT window_timestamp, machine_id, test_station, channel_id, lot_id,
        round((1000 * sum(kept_exact))::DOUBLE / count(kept_exact)) / 1000 AS avg_voltage,
        round(max(volts_exact), 3) AS max_voltage,
        round((1000 * sum(amps_exact))::DOUBLE / count(amps_exact)) / 1000 AS avg_current,
        round((100 * sum(degrees_exact))::DOUBLE / count(degrees_exact)) / 100 AS avg_temperature,
        count(*) AS total_raw_points,
        sum(is_noise)::BIGINT AS is_noise_intercepted,
        sum(is_true_anomaly)::BIGINT AS is_true_anomaly_triggered,
        sum(is_suspect)::BIGINT AS is_fn_suspect_flagged
    FROM exact
    GROUP BY ALL
), keyed AS (
    SELECT md5(concat(machine_id, channel_id, ifnull(test_station, 'NA'), ifnull(lot_id, 'NA'),
        strftime(window_timestamp, '%Y-%m-%d %H:%M:%S'))) AS metric_pk, *
    FROM grouped
)
SELECT *,
    CASE WHEN count(*) OVER (PARTITION BY metric_pk) > 1 THEN 'key_collision'
        WHEN length(channel_id) > 20
            OR greatest(length(machine_id), length(test_station), length(lot_id)) > 50
            THEN 'text_too_long'
        WHEN greatest(abs(avg_voltage), abs(max_voltage), abs(avg_current)) >= 100000
            OR abs(avg_temperature) >= 1000
            THEN 'overflow'
    END AS reason
FROM keyed
