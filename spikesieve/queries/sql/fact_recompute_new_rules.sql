WITH logs AS (SELECT * FROM raw_machine_logs),
revised AS (
    WITH frames AS (SELECT [30] AS lengths), flagged AS ($shared/flags_by_frame)
    SELECT * REPLACE ('v1.1.0' AS data_version) FROM ($shared/accepted_facts)
), standard AS (
    WITH flagged AS ($shared/flags)
    SELECT metric_pk, is_noise_intercepted AS old_noise, is_true_anomaly_triggered AS old_anomalies
    FROM ($shared/groups)
)
SELECT * FROM revised JOIN standard USING (metric_pk)
