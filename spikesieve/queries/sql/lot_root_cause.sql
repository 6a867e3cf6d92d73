WITH visits AS (
    SELECT lot_id, machine_id, sum(total_raw_points) AS n, sum(is_true_anomaly_triggered) AS bad
    FROM fct_machine_metrics
    GROUP BY ALL
), rated AS (
    SELECT *, ifnull(sum(bad) OVER rest / nullif(sum(n) OVER rest, 0), 0) AS background
    FROM visits
    WINDOW rest AS (PARTITION BY machine_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT lot_id, count(*) AS machines, sum(n)::BIGINT AS points, sum(bad)::BIGINT AS anomalies,
    sum(n * background) AS expected_anomalies,
    anomalies / nullif(expected_anomalies, 0) AS lift,
    if(anomalies > 0, first(machine_id ORDER BY bad DESC, machine_id), NULL) AS top_machine
FROM rated
WHERE lot_id IS NOT NULL
GROUP BY lot_id
