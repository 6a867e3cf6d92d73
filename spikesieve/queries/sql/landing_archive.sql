WITH placed AS (
    SELECT log_id, f.* EXCLUDE (log_id),
        ifnull(f.measured_at, l.received_at) < TIMESTAMP '2026-03-30' AS is_old
    FROM raw_machine_logs l LEFT JOIN ($shared/landed_flags) f USING (log_id)
)
SELECT log_id, if(is_old, 'archive', 'landing') AS tier,
    ifnull(is_old AND place + 10 > max(place) FILTER (is_old) OVER series, false) AS is_context,
    if(is_old, NULL, is_noise) AS is_noise,
    if(is_old, NULL, is_true_anomaly) AS is_true_anomaly,
    if(is_old, NULL, is_suspect) AS is_suspect
FROM placed
WINDOW series AS (PARTITION BY machine_id, channel_id)
