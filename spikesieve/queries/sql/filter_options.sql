SELECT 'machine_id' AS field, machine_id AS option_value FROM fct_machine_metrics
UNION
SELECT 'lot_id', lot_id FROM fct_machine_metrics
