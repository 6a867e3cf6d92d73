-- The readings among "logs" with their flags under the standard rules.
WITH frames AS (SELECT [10] AS lengths)
SELECT * FROM ($shared/flags_by_frame)
