WITH delays AS (
    SELECT log_id, epoch_us(received_at) - epoch_us(measured_at) AS delay_us
    FROM ($shared/landed_readings)
)
SELECT machine_id, received_at::DATE AS received_date,
    count(*) AS landed_rows,
    count(*) - count(delay_us) AS rejected_rows,
    count(*) FILTER (-99 IN (voltage, current_amps, temperature)) AS disconnect_rows,
    count(*) FILTER (lot_id IS NULL OR wafer_id_unit_id IS NULL) AS untraced_rows,
    count(*) FILTER (delay_us > 600000000) AS late_readings,
    max(delay_us) AS max_delay_us
FROM raw_machine_logs LEFT JOIN delays USING (log_id)
GROUP BY ALL
