"""Per-machine tuning of the fixed voltage limit on historical readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    try_divide,
    when,
)

from spikesieve.functions.columns import total
from spikesieve.functions.flags import above_limit
from spikesieve.operators.chunks import with_running_sums
from spikesieve.rules import DEFAULT_RULES, TRUE_FAIL, FlagRules
from spikesieve.scratch import materialize


def tune_voltage_limits(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate every labelled voltage as a limit and select the one with the best F1 per machine.

    Voltages at or above a limit raise an alarm, and ties go to the highest limit. Running sums in
    descending voltage order score all candidate limits in one pass.
    """
    counts_df = (
        readings.filter(isnotnull("voltage") & isnotnull("anomaly_type"))
        .groupBy("machine_id", "voltage")
        .agg(
            count("*").alias("seen"),
            count_if(col("anomaly_type") == TRUE_FAIL).alias("failed"),
        )
        .withColumn("depth", -col("voltage"))
    )
    counts_df = materialize(counts_df, "voltages")

    def f1(
        true_positives: Column, predicted_positives: Column, actual_positives: Column
    ) -> Column:
        return try_divide(true_positives * 2, predicted_positives + actual_positives)

    static_counts = (
        total(when(above_limit(rules), col(name))) for name in ("failed", "seen")
    )
    baseline_df = (
        counts_df.groupBy("machine_id")
        .agg(
            F.sum("failed").alias("failures"),
            f1(*static_counts, F.sum("failed")).alias("static_f1"),
        )
        .filter(col("failures") > 0)
    )
    limits_df = with_running_sums(
        counts_df, ["machine_id"], ["depth"], fired=col("seen"), caught=col("failed")
    )
    score = f1(col("caught"), col("fired"), col("failures")).alias("best_f1")
    candidate = struct(score, col("voltage").alias("best_limit"), "fired", "caught")
    best_cols = (
        f"best.{name}" for name in ("best_limit", "fired", "caught", "best_f1")
    )
    return (
        limits_df.join(baseline_df, "machine_id")
        .groupBy("machine_id", "failures", "static_f1")
        .agg(F.max(candidate).alias("best"))
        .select("machine_id", "failures", *best_cols, "static_f1")
    )
