WITH noise AS (SELECT * FROM ($shared/landed_flags) WHERE is_noise = 1)
SELECT n.log_id, machine_id, n.channel_id, n.measured_at,
    count(DISTINCT nullif(o.channel_id, n.channel_id)) AS other_channels,
    other_channels > 0 AS machine_wide
FROM noise n JOIN noise o USING (machine_id)
WHERE abs(epoch_us(n.measured_at) - epoch_us(o.measured_at)) <= 50000
GROUP BY 1, 2, 3, 4
