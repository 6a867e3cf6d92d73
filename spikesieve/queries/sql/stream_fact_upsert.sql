$minute_fact_build
