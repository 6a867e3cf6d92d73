SELECT * EXCLUDE (metric_pk, data_version)
FROM ($shared/stored_facts)
ORDER BY window_timestamp DESC
