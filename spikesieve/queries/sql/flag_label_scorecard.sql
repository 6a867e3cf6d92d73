WITH detectors (detector, number, wanted) AS (
    VALUES ('static_limit', 1, 'true_fail'), ('tester_fail', 2, 'true_fail'),
        ('true_anomaly', 3, 'true_fail'), ('anomaly_or_suspect', 4, 'true_fail'),
        ('noise', 5, 'noise')
), verdicts AS (
    SELECT anomaly_type, unnest(range(1, 6)) AS number,
        unnest([voltage > 8, pass_fail = 'FAIL', is_true_anomaly = 1,
            is_true_anomaly + is_suspect > 0, is_noise = 1]) IS TRUE AS fires
    FROM ($shared/landed_flags)
)
SELECT detector,
    count(*) FILTER (fires AND anomaly_type = wanted) AS tp,
    count(*) FILTER (fires AND anomaly_type <> wanted) AS fp,
    count(*) FILTER (NOT fires AND anomaly_type = wanted) AS fn,
    count(*) FILTER (NOT fires AND anomaly_type <> wanted) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate,
    tp / nullif(tp + fn, 0) AS recall_rate
FROM detectors LEFT JOIN verdicts USING (number)
GROUP BY detector
