WITH flagged AS ($shared/landed_flags)
SELECT s.log_id AS suspect_log_id, b.log_id AS breach_log_id, machine_id, channel_id,
    epoch_us(b.measured_at) - epoch_us(s.measured_at) AS lead_us
FROM flagged s JOIN flagged b USING (machine_id, channel_id)
WHERE s.is_suspect = 1 AND b.voltage > 8 AND lead_us BETWEEN 1 AND 60000000
