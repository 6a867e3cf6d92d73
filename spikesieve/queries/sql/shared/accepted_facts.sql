-- The facts of "flagged".
SELECT * EXCLUDE (reason) REPLACE (
        avg_voltage::DECIMAL(8, 3) AS avg_voltage,
        max_voltage::DECIMAL(8, 3) AS max_voltage,
        avg_current::DECIMAL(8, 3) AS avg_current,
        avg_temperature::DECIMAL(5, 2) AS avg_temperature),
    'v1.0.0' AS data_version
FROM ($shared/groups)
WHERE reason IS NULL
