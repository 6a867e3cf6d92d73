WITH series AS (
    SELECT *, (disconnected OR voltage > 8) IS TRUE AS faulty FROM ($shared/landed_readings)
), members AS (
    SELECT *, place - row_number() OVER (PARTITION BY machine_id, channel_id ORDER BY place) AS run
    FROM series
    WHERE faulty
), faults AS (
    SELECT arg_min(log_id, place) AS first_log_id, machine_id, channel_id,
        min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
        CASE WHEN NOT bool_or(disconnected) THEN 'over_voltage'
            WHEN max(voltage) > 8 THEN 'mixed'
            ELSE 'disconnect'
        END AS fault_kind,
        max(place) AS last_place
    FROM members
    GROUP BY machine_id, channel_id, run
), aftermath AS (
    SELECT first_log_id, min(measured_at) AS next_at,
        CASE WHEN bool_or(faulty) THEN 'relapsed'
            WHEN count(log_id) < 5 THEN 'open'
            WHEN max(measured_at) > max(ended_at) + INTERVAL 30 SECONDS THEN 'stopped'
            WHEN count(*) FILTER (voltage < 6.5) < 5 THEN 'unsettled'
            ELSE 'recovered'
        END AS outcome
    FROM (SELECT *, last_place + unnest([1, 2, 3, 4, 5]) AS place FROM faults)
    LEFT JOIN series USING (machine_id, channel_id, place)
    GROUP BY first_log_id
)
SELECT faults.* EXCLUDE (last_place), outcome, outcome = 'recovered' AS auto_recovered,
    if(auto_recovered, next_at, NULL) AS recovered_at
FROM faults JOIN aftermath USING (first_log_id)
