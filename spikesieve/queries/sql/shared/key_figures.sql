-- The aggregates that make up the key figures of a group of facts.
count(metric_pk) AS fact_rows,
ifnull(sum(is_noise_intercepted), 0)::BIGINT AS noise_total,
ifnull(sum(is_true_anomaly_triggered), 0)::BIGINT AS anomaly_total,
ifnull(sum(is_fn_suspect_flagged), 0)::BIGINT AS suspect_total,
if(fact_rows > 0, 100 * noise_total / fact_rows, 0) AS noise_rate_pct,
noise_total * 1000 AS estimated_savings,
count(*) FILTER (is_true_anomaly_triggered > 0) AS alert_rows,
count(*) FILTER (is_fn_suspect_flagged > 0) AS suspect_rows
