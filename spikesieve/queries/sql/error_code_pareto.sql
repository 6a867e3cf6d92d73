WITH codes AS (
    SELECT test_station, string_split(error_code, ';')[1] AS short_code,
        count(*) AS readings, sum(is_noise)::BIGINT AS noise_readings
    FROM ($shared/landed_flags)
    WHERE pass_fail IN ('FAIL', 'ERROR')
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INT AS code_rank,
    sum(readings) OVER ranking / sum(readings) OVER (PARTITION BY test_station) AS cumulative_share
FROM codes
WINDOW ranking AS (PARTITION BY test_station ORDER BY readings DESC, short_code NULLS LAST)
