WITH gaps AS (
    SELECT *, measured_at - lag(measured_at) OVER series > INTERVAL 30 SECONDS AS splits
    FROM ($shared/landed_readings)
    WINDOW series AS (PARTITION BY machine_id, channel_id ORDER BY place)
), numbered AS (
    SELECT *, count(*) FILTER (splits) OVER series AS session_no
    FROM gaps
    WINDOW series AS (PARTITION BY machine_id, channel_id ORDER BY place)
)
SELECT machine_id, channel_id, min(measured_at) AS started_at, max(measured_at) AS ended_at,
    count(*) AS readings, count(*) - count(voltage) AS no_voltage, max(voltage) AS peak_voltage
FROM numbered
GROUP BY machine_id, channel_id, session_no
