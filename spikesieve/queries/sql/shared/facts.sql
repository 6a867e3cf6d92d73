-- The facts of "logs" under the standard rules.
WITH flagged AS ($shared/flags)
SELECT * FROM ($shared/accepted_facts)
