WITH placed AS (
    SELECT *,
        date_sub('minute', min(window_timestamp) OVER whole, window_timestamp) AS m,
        date_sub('minute', min(window_timestamp) OVER whole, max(window_timestamp) OVER whole)
            AS last_m
    FROM ($fact_filtered)
    WINDOW whole AS (PARTITION BY view_id)
)
SELECT view_id, (500 * m // (last_m + 1))::INT AS bucket_no,
    min(window_timestamp) AS started_at, max(window_timestamp) AS ended_at, count(*) AS fact_rows,
    min(avg_voltage) AS low_mean, max(avg_voltage) AS high_mean, max(max_voltage) AS peak_voltage
FROM placed
GROUP BY ALL
