SELECT view_id, metric_pk, window_timestamp,
    unnest(['avg_voltage', 'max_voltage']) AS variable,
    unnest([avg_voltage, max_voltage]) AS value
FROM ($fact_filtered)
ORDER BY view_id, window_timestamp
