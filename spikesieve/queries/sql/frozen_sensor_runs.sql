WITH logs AS (
    SELECT * FROM raw_machine_logs
    QUALIFY row_number() OVER (PARTITION BY $shared/log_fields ORDER BY log_id) = 1
), repeats AS (
    SELECT * FROM ($shared/readings)
    QUALIFY voltage = lag(voltage) OVER (PARTITION BY machine_id, channel_id ORDER BY place)
), numbered AS (
    SELECT *, place - row_number() OVER (PARTITION BY machine_id, channel_id ORDER BY place) AS run
    FROM repeats
)
SELECT arg_min(log_id, place) AS first_log_id, machine_id, channel_id,
    min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
    count(*) FILTER (pass_fail = 'PASS') AS passed_readings, max(voltage) AS frozen_voltage
FROM numbered
GROUP BY machine_id, channel_id, run
HAVING readings >= 10
