WITH used AS (
    SELECT *, anomaly_type = 'normal' AND pass_fail = 'PASS' AS healthy
    FROM ($shared/landed_readings)
    WHERE current_amps IS NOT NULL AND temperature IS NOT NULL
), lines AS (
    SELECT machine_id, count(*) AS training_readings,
        regr_intercept(temperature, current_amps) AS intercept,
        regr_slope(temperature, current_amps) AS slope
    FROM used
    WHERE healthy
    GROUP BY machine_id
    HAVING training_readings >= 30 AND count(DISTINCT current_amps) > 1
), residuals AS (
    SELECT lines.*, temperature - intercept - slope * current_amps AS residual,
        sqrt(avg(residual * residual) FILTER (healthy) OVER (PARTITION BY machine_id)) AS rmse
    FROM used JOIN lines USING (machine_id)
)
SELECT machine_id, training_readings, intercept, slope, rmse,
    count(*) FILTER (residual > greatest(3 * rmse, 1e-9)) AS hot_readings
FROM residuals
GROUP BY ALL
