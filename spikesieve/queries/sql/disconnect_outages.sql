WITH series AS ($shared/landed_readings),
cut_off AS (
    SELECT *, place - row_number() OVER (PARTITION BY machine_id, channel_id ORDER BY place) AS run
    FROM series
    WHERE disconnected
), outages AS (
    SELECT arg_min(log_id, place) AS first_log_id, machine_id, channel_id,
        min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
        max(place) + 1 AS place
    FROM cut_off
    GROUP BY machine_id, channel_id, run
)
SELECT outages.* EXCLUDE (place), measured_at AS recovered_at
FROM outages LEFT JOIN series USING (machine_id, channel_id, place)
