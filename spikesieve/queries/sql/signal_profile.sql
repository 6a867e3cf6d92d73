WITH long_form AS (
    SELECT unnest(['voltage', 'current_amps', 'temperature']) AS measure,
        unnest([if(isfinite(x), x, NULL) FOR x IN [voltage, current_amps, temperature]]) AS v
    FROM raw_machine_logs
)
SELECT measure, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (VALUES ('voltage'), ('current_amps'), ('temperature')) AS measures (measure)
LEFT JOIN long_form USING (measure)
GROUP BY measure
