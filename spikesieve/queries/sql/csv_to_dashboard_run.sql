WITH logs AS (
    SELECT *, row_number() OVER (ORDER BY if(isfinite(voltage), nullif(voltage, -99), NULL)
        NULLS LAST, test_station NULLS LAST, lot_id NULLS LAST) AS log_id
    FROM ($csv_landing_load)
), earlier AS ($shared/stored_facts), incoming AS ($shared/facts)
SELECT machine_id, sum(total_raw_points)::BIGINT AS total_raw_points, $shared/key_figures
FROM ($shared/upsert)
GROUP BY machine_id
