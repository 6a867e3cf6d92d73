SELECT wafer_id_unit_id, count(*) AS readings, count(DISTINCT machine_id) AS machines,
    min(measured_at) AS first_at, max(measured_at) AS last_at,
    bool_or(pass_fail = 'FAIL') IS TRUE AS tester_failed,
    CASE WHEN sum(is_true_anomaly) > 0 THEN 'reject'
        WHEN bool_or(is_suspect = 1 OR (pass_fail = 'FAIL' AND is_noise = 0)) THEN 'review'
        ELSE 'pass'
    END AS disposition
FROM ($shared/landed_flags)
WHERE wafer_id_unit_id IS NOT NULL
GROUP BY wafer_id_unit_id
