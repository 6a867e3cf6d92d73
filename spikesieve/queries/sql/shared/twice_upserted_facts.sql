-- The stored facts after a load of the landing table and another with the late rows.
WITH earlier AS ($fact_upsert), incoming AS ($shared/enlarged_facts)
SELECT * FROM ($shared/upsert)
