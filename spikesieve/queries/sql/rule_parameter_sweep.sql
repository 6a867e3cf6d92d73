WITH logs AS (SELECT * FROM raw_machine_logs),
frames AS (SELECT [10, 20, 50] AS lengths),
settings AS (
    SELECT preceding_rows, unnest([2, 2.5, 3]::DOUBLE[]) AS sigma
    FROM (SELECT unnest(lengths) AS preceding_rows FROM frames)
)
SELECT s.preceding_rows, sigma,
    count(*) FILTER (isolated) AS noise,
    count(*) FILTER (sustained) AS true_anomalies,
    count(*) FILTER (sustained AND anomaly_type = 'true_fail') AS caught_failures,
    count(*) FILTER (sustained AND anomaly_type <> 'true_fail') AS false_alarms,
    count(*) FILTER (isolated AND anomaly_type = 'true_fail') AS hidden_failures
FROM settings s
LEFT JOIN ($shared/flags_by_frame) f
    ON f.preceding_rows = s.preceding_rows AND voltage > 8 AND abs(z_score) > sigma
GROUP BY ALL
