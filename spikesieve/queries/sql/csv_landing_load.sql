SELECT file_id, f[1] AS timestamp_text, f[2] AS machine_id, f[3] AS test_station,
    f[4] AS channel_id, f[5] AS lot_id, f[6] AS wafer_id_unit_id, f[7]::DOUBLE AS voltage,
    f[8]::DOUBLE AS current_amps, f[9]::DOUBLE AS temperature, f[10]::BIGINT AS test_duration_ms,
    f[11] AS pass_fail, f[12] AS error_code, f[13] AS anomaly_type
FROM ($shared/parsed_lines)
WHERE reason IS NULL
