SELECT lot_id, test_station, count(*) AS readings, count(*) FILTER (voltage > 8) AS above_limit,
    avg(voltage) AS mean_voltage, stddev_samp(voltage) AS std_voltage,
    (8 - mean_voltage) / nullif(3 * std_voltage, 0) AS upper_capability
FROM ($shared/landed_flags)
WHERE voltage IS NOT NULL AND is_noise = 0
GROUP BY lot_id, test_station
