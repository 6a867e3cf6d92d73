-- The readings among "logs" with the statistics of a frame of "preceding_rows" from "frames".
WITH framed AS (
    SELECT *,
        list(voltage) OVER (series ROWS preceding_rows PRECEDING) AS volts,
        lag(voltage) OVER series AS prev_volt,
        lead(voltage) OVER series AS next_volt
    FROM (SELECT *, unnest((SELECT lengths FROM frames)) AS preceding_rows FROM ($shared/readings))
    WINDOW series AS (PARTITION BY preceding_rows, machine_id, channel_id ORDER BY place)
)
SELECT *,
    list_avg(volts) AS rolling_avg,
    CASE WHEN list_count(volts) < 2 THEN 0.001
        WHEN list_min(volts) = list_max(volts) THEN 0
        ELSE list_stddev_samp(volts)
    END AS rolling_std,
    if(rolling_std > 0, (voltage - rolling_avg) / rolling_std, 0) AS z_score
FROM framed
