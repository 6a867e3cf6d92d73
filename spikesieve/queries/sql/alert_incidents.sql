WITH RECURSIVE alerted AS (SELECT * FROM fct_machine_metrics WHERE is_true_anomaly_triggered > 0),
links AS (
    SELECT a.metric_pk, b.metric_pk AS other
    FROM alerted a JOIN alerted b
        ON b.window_timestamp BETWEEN a.window_timestamp - INTERVAL 5 MINUTES
            AND a.window_timestamp + INTERVAL 5 MINUTES
    WHERE a.machine_id = b.machine_id OR a.lot_id = b.lot_id
), reached (metric_pk, origin) AS (
    SELECT metric_pk, metric_pk FROM alerted
    UNION
    SELECT other, origin FROM reached JOIN links USING (metric_pk) WHERE origin < other
), members AS (SELECT metric_pk, min(origin) AS incident_id FROM reached GROUP BY metric_pk)
SELECT metric_pk, incident_id,
    count(*) OVER incident AS alerts,
    count(DISTINCT machine_id) OVER incident AS machines,
    min(window_timestamp) OVER incident AS started_at,
    max(window_timestamp) OVER incident AS ended_at
FROM alerted JOIN members USING (metric_pk)
WINDOW incident AS (PARTITION BY incident_id)
