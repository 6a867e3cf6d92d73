SELECT * FROM ($shared/stored_facts)
WHERE machine_id = 'TST-00007'
    AND window_timestamp >= TIMESTAMP '2026-03-16' AND window_timestamp < TIMESTAMP '2026-03-23'
