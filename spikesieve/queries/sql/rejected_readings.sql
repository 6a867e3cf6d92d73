WITH logs AS (SELECT * FROM raw_machine_logs)
SELECT log_id, timestamp_text, machine_id, channel_id,
    CASE WHEN timestamp_text IS NULL THEN 'no_timestamp'
        WHEN measured_at IS NULL THEN 'bad_timestamp'
        WHEN machine_id IS NULL THEN 'no_machine'
        WHEN channel_id IS NULL THEN 'no_channel'
    END AS reason
FROM ($shared/typed_logs)
WHERE reason IS NOT NULL
