$csv_landing_load
