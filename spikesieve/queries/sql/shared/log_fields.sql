timestamp_text, machine_id, test_station, channel_id, lot_id, wafer_id_unit_id, voltage,
current_amps, temperature, test_duration_ms, pass_fail, error_code, anomaly_type
