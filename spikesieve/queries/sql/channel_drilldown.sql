WITH levels AS (
    SELECT drill_level, machine_id,
        if(drill_level > 1, channel_id, NULL) AS channel_id,
        if(drill_level > 2, test_station, NULL) AS test_station,
        sum(total_raw_points)::BIGINT AS points,
        sum(is_noise_intercepted)::BIGINT AS noise_total,
        sum(is_true_anomaly_triggered)::BIGINT AS anomaly_total,
        sum(is_fn_suspect_flagged)::BIGINT AS suspect_total,
        max(max_voltage) AS peak_voltage
    FROM (SELECT *, unnest([1, 2, 3]) AS drill_level FROM fct_machine_metrics)
    GROUP BY 1, 2, 3, 4
)
SELECT *, rank() OVER (
    PARTITION BY [machine_id, channel_id][:drill_level - 1] ORDER BY anomaly_total DESC
)::INT AS anomaly_rank
FROM levels
