WITH landed AS (
    SELECT window_timestamp, machine_id, test_station, channel_id, lot_id, count(*) AS n
    FROM ($shared/landed_readings)
    GROUP BY ALL
), loaded AS (
    SELECT window_timestamp, machine_id, test_station, channel_id, lot_id,
        sum(total_raw_points) AS n
    FROM fct_machine_metrics
    WHERE window_timestamp::DATE IN (SELECT window_timestamp::DATE FROM landed)
    GROUP BY ALL
)
SELECT ifnull(a.machine_id, b.machine_id) AS machine_id,
    ifnull(a.window_timestamp, b.window_timestamp)::DATE AS work_date,
    ifnull(sum(a.n), 0)::BIGINT AS readings,
    ifnull(sum(b.n), 0)::BIGINT AS stored_points,
    count(*) FILTER (a.n = b.n) AS matched_groups,
    count(*) FILTER (a.n <> b.n) AS differing_groups,
    count(*) FILTER (b.n IS NULL) AS unloaded_groups,
    count(*) FILTER (a.n IS NULL) AS orphan_groups
FROM landed a FULL JOIN loaded b
    ON a.window_timestamp = b.window_timestamp AND a.machine_id = b.machine_id
    AND a.channel_id = b.channel_id AND a.test_station IS NOT DISTINCT FROM b.test_station
    AND a.lot_id IS NOT DISTINCT FROM b.lot_id
GROUP BY 1, 2
