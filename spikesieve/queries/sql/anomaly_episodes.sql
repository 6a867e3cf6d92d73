WITH high AS (
    SELECT *, place - row_number() OVER (PARTITION BY machine_id, channel_id ORDER BY place) AS run
    FROM ($shared/landed_flags)
    WHERE voltage >= 7
)
SELECT arg_min(log_id, place) AS first_log_id, machine_id, channel_id,
    min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
    max(voltage) AS peak_voltage, max(temperature) AS peak_temperature,
    sum(is_true_anomaly)::BIGINT AS flagged_readings
FROM high
GROUP BY machine_id, channel_id, run
HAVING readings > 1 AND peak_voltage > 8
