WITH earlier AS ($shared/stored_facts), incoming AS ($minute_fact_build)
SELECT * FROM ($shared/upsert)
