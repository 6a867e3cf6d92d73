WITH flagged AS ($shared/landed_flags)
SELECT window_timestamp, machine_id, test_station, channel_id, lot_id, metric_pk,
    total_raw_points, reason
FROM ($shared/groups)
WHERE reason IS NOT NULL
