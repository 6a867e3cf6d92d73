"""Production quality metrics derived from the flags, by unit, lot and station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from spikesieve.functions.columns import holds
from spikesieve.functions.flags import above_limit
from spikesieve.functions.measures import sample_stddev
from spikesieve.rules import ERROR, FAIL, DEFAULT_RULES, FlagRules


def _tester_failed() -> Column:
    return holds(col("pass_fail") == FAIL)


def _failed_without_noise() -> Column:
    return _tester_failed() & (col("is_noise") == 0)


def compute_unit_verdicts(flagged: DataFrame) -> DataFrame:
    """Summarise each unit's test history and assign a disposition, ignoring noise failures."""
    needs_review = (col("is_suspect") == 1) | _failed_without_noise()
    disposition = (
        when(F.max("is_true_anomaly") == 1, "reject")
        .when(bool_or(needs_review), "review")
        .otherwise("pass")
    )
    return (
        flagged.filter(col("wafer_id_unit_id").isNotNull())
        .groupBy("wafer_id_unit_id")
        .agg(
            count("*").alias("readings"),
            count_distinct("machine_id").alias("machines"),
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
            bool_or(_tester_failed()).alias("tester_failed"),
            disposition.alias("disposition"),
        )
    )


def compute_yield_by_lot(flagged: DataFrame) -> DataFrame:
    """Compute each lot's yield, both as reported by the tester and ignoring noise failures."""
    return (
        flagged.filter(col("wafer_id_unit_id").isNotNull())
        .groupBy("lot_id", "wafer_id_unit_id")
        .agg(
            bool_or(_tester_failed()).alias("failed"),
            bool_or(_failed_without_noise()).alias("failed_without_noise"),
        )
        .groupBy("lot_id")
        .agg(
            count("*").alias("units"),
            count_if(~col("failed")).alias("tester_good"),
            count_if(~col("failed_without_noise")).alias("filtered_good"),
        )
        .withColumn("tester_yield", col("tester_good") / col("units"))
        .withColumn("filtered_yield", col("filtered_good") / col("units"))
    )


def compute_lot_anomaly_lift(facts: DataFrame) -> DataFrame:
    """Compare each lot's anomaly count with that expected from its machines' rates on other lots.

    A ``lift`` well above 1 suggests the lot is the cause; a value near 1 suggests the machines
    that tested it.
    """
    points = col("points")
    anomalies = col("anomalies")
    machine_lot_totals = facts.groupBy("machine_id", "lot_id").agg(
        F.sum("total_raw_points").alias("points"),
        F.sum("is_true_anomaly_triggered").alias("anomalies"),
    )
    machine_totals = machine_lot_totals.groupBy("machine_id").agg(
        F.sum(points).alias("all_points"), F.sum(anomalies).alias("all_anomalies")
    )
    baseline_rate = try_divide(
        col("all_anomalies") - anomalies, col("all_points") - points
    )
    top_machine = F.min(struct((-anomalies).alias("fewest"), "machine_id"))[
        "machine_id"
    ]
    expected_anomalies = F.sum(points * zeroifnull(baseline_rate))
    return (
        machine_lot_totals.filter(col("lot_id").isNotNull())
        .join(machine_totals, "machine_id")
        .groupBy("lot_id")
        .agg(
            count("*").alias("machines"),
            F.sum(points).alias("points"),
            F.sum(anomalies).alias("anomalies"),
            expected_anomalies.alias("expected_anomalies"),
            try_divide(F.sum(anomalies), expected_anomalies).alias("lift"),
            when(F.sum(anomalies) > 0, top_machine).alias("top_machine"),
        )
    )


def rank_error_codes(flagged: DataFrame) -> DataFrame:
    """Rank the error codes of failed readings by frequency per station, with noise counts."""
    code_counts = (
        flagged.filter(col("pass_fail").isin(FAIL, ERROR))
        .groupBy(
            "test_station", substring_index("error_code", ";", 1).alias("short_code")
        )
        .agg(count("*").alias("readings"), F.sum("is_noise").alias("noise_readings"))
    )
    # Each window partition has only one row per error code.
    station_window = Window.partitionBy("test_station")
    rank_window = station_window.orderBy(desc("readings"), asc_nulls_last("short_code"))
    return code_counts.withColumns(
        {
            "code_rank": row_number().over(rank_window),
            "cumulative_share": F.sum("readings").over(rank_window)
            / F.sum("readings").over(station_window),
        }
    )


def compute_upper_capability(
    flagged: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the upper process capability index of the voltage per lot and station.

    The index is ``(limit - mean) / (3 * stddev)``, excluding noise readings.
    """
    margin = rules.voltage_limit - col("mean_voltage")
    return (
        flagged.filter(col("voltage").isNotNull() & (col("is_noise") == 0))
        .groupBy("lot_id", "test_station")
        .agg(
            count("*").alias("readings"),
            count_if(above_limit(rules)).alias("above_limit"),
            avg("voltage").alias("mean_voltage"),
            sample_stddev(col("voltage")).alias("std_voltage"),
        )
        .withColumn("upper_capability", try_divide(margin, col("std_voltage") * 3))
    )
