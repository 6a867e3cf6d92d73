SELECT grouping(machine_id) = 1 AS all_machines, grouping(lot_id) = 1 AS all_lots, machine_id,
    lot_id, $shared/key_figures
FROM fct_machine_metrics
GROUP BY CUBE (machine_id, lot_id)
