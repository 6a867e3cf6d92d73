"""Rollups by equipment hierarchy, by hour and day, and by block of readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from spikesieve.functions.columns import integer_divide
from spikesieve.functions.flags import flag_totals
from spikesieve.functions.measures import decimal_mean
from spikesieve.functions.times import truncate_time
from spikesieve.operators.scoring import flag_readings_with_position
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.schemas import FACT_COUNTS, FACT_FLAG_COUNTS, SERIES_KEYS

# The rate at which each flag, alone, halves a machine's health score.
HALVING_RATES = {"noise_rate": 0.1, "anomaly_rate": 0.002, "suspect_rate": 0.02}


def drill_down(facts: DataFrame) -> DataFrame:
    """Aggregate facts by machine, channel and station, ranked by anomalies within each parent."""
    hierarchy = (*SERIES_KEYS, "test_station")
    depth = lit(len(hierarchy)) - grouping("channel_id") - grouping("test_station")
    subtotals = facts.groupingSets(
        [hierarchy[:1], hierarchy[:2], hierarchy], *hierarchy
    ).agg(
        depth.alias("drill_level"),
        F.sum("total_raw_points").alias("points"),
        F.sum("is_noise_intercepted").alias("noise_total"),
        F.sum("is_true_anomaly_triggered").alias("anomaly_total"),
        F.sum("is_fn_suspect_flagged").alias("suspect_total"),
        F.max("max_voltage").alias("peak_voltage"),
    )
    # The largest window partition has only one row per machine.
    level = col("drill_level")
    sibling_window = Window.partitionBy(
        level, when(level > 1, col("machine_id")), when(level > 2, col("channel_id"))
    )
    rank = F.rank().over(sibling_window.orderBy(desc("anomaly_total")))
    return subtotals.select(
        level, *subtotals.drop("drill_level").columns, rank.alias("anomaly_rank")
    )


def score_daily_health(facts: DataFrame) -> DataFrame:
    """Compute a health score per machine and day, from 100 (no flags) down towards 0."""
    points = F.sum("total_raw_points")
    rates = (
        when(points > 0, F.sum(count_col) / points).alias(rate_col)
        for rate_col, count_col in zip(HALVING_RATES, FACT_FLAG_COUNTS)
    )
    penalty = sum(
        col(rate_col) / halving_rate for rate_col, halving_rate in HALVING_RATES.items()
    )
    return (
        facts.groupBy(
            "machine_id", col("window_timestamp").cast("date").alias("work_date")
        )
        .agg(points.alias("points"), *rates)
        .withColumn("health_score", 100 / (1 + penalty))
    )


def roll_up(facts: DataFrame, grains: tuple[str, ...] = ("hour", "day")) -> DataFrame:
    """Aggregate facts per channel and period. Voltage is the unweighted mean of minute means."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            truncate_time(grain, col("window_timestamp")).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        facts.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", *SERIES_KEYS)
        .agg(
            count("*").alias("fact_rows"),
            decimal_mean("avg_voltage").alias("avg_voltage"),
            F.max("max_voltage").alias("max_voltage"),
            *(F.sum(name).alias(name) for name in FACT_COUNTS),
        )
    )


def downsample_series(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES, block_size: int = 10
) -> DataFrame:
    """Downsample to one row per ``block_size`` consecutive readings, preserving peaks and flags."""
    block_no = integer_divide(col("position") - 1, block_size)
    return (
        flag_readings_with_position(readings, rules)
        .groupBy(*SERIES_KEYS, block_no.alias("block_no"))
        .agg(
            F.min("measured_at").alias("started_at"),
            F.max("measured_at").alias("ended_at"),
            count("*").alias("readings"),
            avg(when(col("is_noise") == 0, col("voltage"))).alias("mean_voltage"),
            F.max("voltage").alias("peak_voltage"),
            *flag_totals(),
        )
    )
