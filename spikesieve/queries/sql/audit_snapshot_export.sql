SELECT window_timestamp::DATE AS work_date,
    count(*) AS fact_rows,
    count(DISTINCT machine_id) AS machines,
    sum(total_raw_points)::BIGINT AS total_raw_points,
    sum(is_noise_intercepted)::BIGINT AS noise_total,
    sum(is_true_anomaly_triggered)::BIGINT AS anomaly_total,
    sum(is_fn_suspect_flagged)::BIGINT AS suspect_total,
    ifnull(sum(avg_voltage) * 1000, 0)::BIGINT AS millivolt_sum
FROM fct_machine_metrics
GROUP BY work_date
