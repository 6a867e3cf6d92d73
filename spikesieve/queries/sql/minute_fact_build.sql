WITH logs AS (SELECT * FROM raw_machine_logs)
SELECT * FROM ($shared/facts)
