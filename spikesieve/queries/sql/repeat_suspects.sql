WITH suspects AS (SELECT * FROM ($shared/landed_flags) WHERE is_suspect = 1)
SELECT s.log_id, machine_id, channel_id, s.measured_at,
    count(*) AS recent_suspects, count(DISTINCT o.wafer_id_unit_id) AS recent_units
FROM suspects s JOIN suspects o USING (machine_id, channel_id)
WHERE o.measured_at BETWEEN s.measured_at - INTERVAL 10 MINUTES AND s.measured_at
GROUP BY 1, 2, 3, 4
HAVING recent_suspects >= 3
