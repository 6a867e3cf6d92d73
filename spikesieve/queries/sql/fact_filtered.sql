SELECT view_id, f.* EXCLUDE (data_version)
FROM dashboard_views v JOIN ($shared/stored_facts) f
    ON (v.machine_id IS NULL OR v.machine_id = f.machine_id)
    AND (v.lot_id IS NULL OR v.lot_id = f.lot_id)
