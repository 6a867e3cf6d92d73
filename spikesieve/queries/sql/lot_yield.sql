SELECT lot_id,
    count(DISTINCT wafer_id_unit_id) AS units,
    units - count(DISTINCT wafer_id_unit_id) FILTER (pass_fail = 'FAIL') AS tester_good,
    units - count(DISTINCT wafer_id_unit_id) FILTER (pass_fail = 'FAIL' AND is_noise = 0)
        AS filtered_good,
    tester_good / units AS tester_yield,
    filtered_good / units AS filtered_yield
FROM ($shared/landed_flags)
WHERE wafer_id_unit_id IS NOT NULL
GROUP BY lot_id
