WITH earlier AS ($minute_fact_build), incoming AS ($shared/enlarged_facts)
SELECT * FROM ($shared/upsert)
