"""Shewhart individuals charts of each channel's per-minute voltages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, signum, when

from spikesieve.functions.columns import holds
from spikesieve.operators.chunks import SeriesChunks
from spikesieve.schemas import FACT_ORDER, SERIES_KEYS
from spikesieve.scratch import materialize_if_large

# The expected range of two normal values, in standard deviations (the chart constant d2).
MOVING_RANGE_D2 = 1.128


def prepare_chart_points(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null mean voltage and add it as integer ``millivolts`` for exact sums."""
    millivolts = (col("avg_voltage") * 1000).cast("long")
    return facts.filter(col("avg_voltage").isNotNull()).select(
        "metric_pk",
        *SERIES_KEYS,
        "window_timestamp",
        "avg_voltage",
        millivolts.alias("millivolts"),
    )


def compute_control_charts(
    facts: DataFrame, sigmas: float = 3.0, min_run_length: int = 9
) -> DataFrame:
    """Compute each point's centre line, control limits and run length on one side of the centre.

    Sigma is estimated from the average moving range, which slow drift does not inflate.
    """
    chunks = SeriesChunks(
        prepare_chart_points(facts), SERIES_KEYS, FACT_ORDER, before=1
    )
    lagged = chunks.rows.withColumn("previous", lag("millivolts").over(chunks.window))
    points = materialize_if_large(
        chunks.own_rows(chunks.running_sum(lagged, position=lit(1))), "chart"
    )

    value = col("millivolts")
    position = col("position")
    chart_stats = points.groupBy(*SERIES_KEYS).agg(
        F.sum(value).alias("total"),
        count("*").alias("size"),
        (avg(F.abs(value - col("previous"))) / MOVING_RANGE_D2 * sigmas).alias(
            "margin"
        ),
    )

    def get_side(millivolts: Column) -> Column:
        return signum(millivolts * col("size") - col("total"))

    run_chunks = SeriesChunks(
        points.join(chart_stats, list(SERIES_KEYS)), SERIES_KEYS, ["position"]
    )
    side_changed = ~get_side(value).eqNullSafe(get_side(col("previous")))
    runs = run_chunks.own_rows(
        run_chunks.running_max(run_chunks.rows, run_start=when(side_changed, position))
    )

    centre = col("total") / col("size")
    margin = col("margin")
    run_length = when(get_side(value) == 0, 0).otherwise(
        position - col("run_start") + 1
    )
    return runs.select(
        "metric_pk",
        *SERIES_KEYS,
        "window_timestamp",
        "avg_voltage",
        (centre / 1000).alias("centre"),
        ((centre - margin) / 1000).alias("lower_limit"),
        ((centre + margin) / 1000).alias("upper_limit"),
        holds(F.abs(value - centre) > margin).alias("beyond_limits"),
        run_length.alias("side_run"),
        (run_length >= min_run_length).alias("long_run"),
    )
