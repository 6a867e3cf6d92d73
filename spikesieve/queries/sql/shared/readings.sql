-- The readings among "logs".
SELECT
    * REPLACE (
        if(isfinite(voltage), nullif(voltage, -99), NULL) AS voltage,
        if(isfinite(current_amps), nullif(current_amps, -99), NULL) AS current_amps,
        if(isfinite(temperature), nullif(temperature, -99), NULL) AS temperature),
    coalesce(-99 IN (t.voltage, t.current_amps, t.temperature), false) AS disconnected,
    date_trunc('minute', measured_at) AS window_timestamp,
    row_number() OVER (PARTITION BY machine_id, channel_id ORDER BY measured_at, log_id) AS place
FROM ($shared/typed_logs) t
WHERE measured_at IS NOT NULL AND machine_id IS NOT NULL AND channel_id IS NOT NULL
