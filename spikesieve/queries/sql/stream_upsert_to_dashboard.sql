WITH states AS (
    SELECT 0 AS load_no, * FROM ($shared/stored_facts)
    UNION ALL SELECT 1, * FROM ($fact_upsert)
    UNION ALL SELECT unnest([2, 3]), * FROM ($shared/twice_upserted_facts)
), marked AS (
    SELECT *,
        max(is_true_anomaly_triggered) OVER so_far > 0 AS alerted,
        max(is_fn_suspect_flagged) OVER so_far > 0 AS queued
    FROM states
    WINDOW so_far AS (PARTITION BY metric_pk ORDER BY load_no)
)
SELECT v.load_no, view_id, $shared/key_figures,
    count(*) FILTER (alerted) AS alerts_sent, count(*) FILTER (queued) AS reviews_sent
FROM (SELECT unnest([0, 1, 2, 3]) AS load_no, * FROM dashboard_views) v
LEFT JOIN marked f ON f.load_no = v.load_no
    AND (v.machine_id IS NULL OR v.machine_id = f.machine_id)
    AND (v.lot_id IS NULL OR v.lot_id = f.lot_id)
GROUP BY v.load_no, view_id
