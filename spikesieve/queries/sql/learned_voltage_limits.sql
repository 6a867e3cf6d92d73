WITH scored AS (
    SELECT machine_id, voltage,
        count(*) FILTER (anomaly_type = 'true_fail') OVER machine AS failures,
        count(*) OVER firing AS fired,
        count(*) FILTER (anomaly_type = 'true_fail') OVER firing AS caught,
        2 * count(*) FILTER (anomaly_type = 'true_fail' AND voltage > 8) OVER machine
            / (count(*) FILTER (voltage > 8) OVER machine + failures) AS static_f1
    FROM ($shared/landed_readings)
    WHERE voltage IS NOT NULL AND anomaly_type IS NOT NULL
    WINDOW machine AS (PARTITION BY machine_id),
        firing AS (PARTITION BY machine_id ORDER BY voltage DESC)
)
SELECT DISTINCT ON (machine_id) machine_id, failures, voltage AS best_limit, fired, caught,
    2 * caught / (fired + failures) AS best_f1, static_f1
FROM scored
WHERE failures > 0
ORDER BY machine_id, best_f1 DESC, voltage DESC
