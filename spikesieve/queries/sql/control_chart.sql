WITH points AS (
    SELECT *,
        row_number() OVER in_order AS place,
        abs(avg_voltage::DOUBLE - lag(avg_voltage) OVER in_order) AS step,
        avg(avg_voltage) OVER chart AS centre,
        sign(avg_voltage * count(*) OVER chart - sum(avg_voltage) OVER chart) AS side
    FROM fct_machine_metrics
    WHERE avg_voltage IS NOT NULL
    WINDOW chart AS (PARTITION BY machine_id, channel_id),
        in_order AS (PARTITION BY machine_id, channel_id ORDER BY window_timestamp, metric_pk)
), runs AS (
    SELECT *,
        3 * avg(step) OVER (PARTITION BY machine_id, channel_id) / 1.128 AS margin,
        place - row_number() OVER (PARTITION BY machine_id, channel_id, side ORDER BY place) AS run
    FROM points
)
SELECT metric_pk, machine_id, channel_id, window_timestamp, avg_voltage, centre,
    centre - margin AS lower_limit,
    centre + margin AS upper_limit,
    (side <> 0 AND abs(avg_voltage - centre) > margin) IS TRUE AS beyond_limits,
    abs(side) * row_number() OVER (PARTITION BY machine_id, channel_id, side, run ORDER BY place)
        AS side_run,
    side_run >= 9 AS long_run
FROM runs
