-- Every row of "logs", with its time if that is valid.
SELECT *,
    CASE WHEN regexp_full_match(
            timestamp_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND timestamp_text >= '0001'
        THEN TRY_CAST(timestamp_text AS TIMESTAMP)
    END AS measured_at
FROM logs
