-- The readings among "logs" with their flags, for each length of frame in "frames".
SELECT *,
    (voltage > 8 AND abs(z_score) > 3) IS TRUE AS spike,
    (prev_volt < 7 AND next_volt < 7) IS TRUE AS isolated,
    (greatest(prev_volt, next_volt) >= 7) IS TRUE AS sustained,
    (spike AND isolated)::INT AS is_noise,
    (spike AND sustained)::INT AS is_true_anomaly,
    ((voltage >= 6.5 AND voltage <= 8 AND temperature > 55 AND test_duration_ms > 300) IS TRUE)::INT
        AS is_suspect
FROM ($shared/scores)
