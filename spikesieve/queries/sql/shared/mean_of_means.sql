(round((sum(avg_voltage) * 1000)::DOUBLE / count(avg_voltage)) / 1000)::DECIMAL(8, 3)
