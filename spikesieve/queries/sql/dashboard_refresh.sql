SELECT view_id, $shared/key_figures
FROM dashboard_views LEFT JOIN ($fact_filtered) USING (view_id)
GROUP BY view_id
