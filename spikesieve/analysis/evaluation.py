"""Evaluation of the flag rules against a fixed-limit baseline and the engineers' labels."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    exists,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spikesieve.functions.columns import with_pushdown_barrier, holds
from spikesieve.functions.flags import (
    above_limit,
    flag_totals,
    is_isolated,
    is_sustained,
    spike_score,
)
from spikesieve.operators.chunks import IS_OWNED
from spikesieve.operators.facts import with_window_timestamp
from spikesieve.operators.scoring import chunk_readings, frame_readings, with_flags
from spikesieve.rules import FAIL, NOISE, DEFAULT_RULES, TRUE_FAIL, FlagRules
from spikesieve.schemas import READING_KEYS, SERIES_MINUTE_KEYS


def compare_with_fixed_limit(
    flagged: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Break down each machine's fixed-limit voltage alarms by the flag the rules assign."""
    unflagged = col("above_limit") - col("noise") - col("true_anomalies")
    counts = flagged.groupBy("machine_id").agg(
        count("*").alias("readings"),
        count_if(above_limit(rules)).alias("above_limit"),
        *flag_totals(),
    )
    return counts.select(
        *counts.drop("suspects").columns, unflagged.alias("unflagged"), "suspects"
    )


def find_unflagged_high_voltages(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Return unflagged readings above the voltage limit, with the first matching ``cause``:

    - ``unknown_neighbour``: it is a spike, but a neighbour needed to classify it is missing.
    - ``masked``: an earlier high voltage in the window frame has inflated the standard deviation.
    - ``short_frame``: the frame is incomplete, at the start of a series or after a disconnect.
    - ``restless_frame``: the frame is complete and its voltages are low, but they vary too much.
    """
    preceding_voltages = col("earlier_volts")
    cause = (
        when(col("z_size") > rules.sigma, "unknown_neighbour")
        .when(array_max(preceding_voltages) >= rules.neighbour_limit, "masked")
        .when(exists(preceding_voltages, isnull), "short_frame")
        .otherwise("restless_frame")
    )
    is_flagged = (col("z_size") > rules.sigma) & (
        is_isolated(rules) | is_sustained(rules)
    )
    return (
        frame_readings(readings, rules.preceding_rows)
        .filter(above_limit(rules))
        .withColumn("z_size", with_pushdown_barrier(spike_score(rules)))
        .filter(~holds(is_flagged))
        .select(
            *READING_KEYS, "voltage", "z_size", "anomaly_type", cause.alias("cause")
        )
    )


def measure_noise_impact(flagged: DataFrame) -> DataFrame:
    """Compute the mean voltage with and without noise, for each channel and minute that has noise."""
    return (
        with_window_timestamp(flagged)
        .groupBy(*SERIES_MINUTE_KEYS)
        .agg(
            F.sum("is_noise").alias("noise_readings"),
            avg("voltage").alias("raw_mean"),
            avg(when(col("is_noise") == 0, col("voltage"))).alias("filtered_mean"),
            F.max("voltage").alias("peak_voltage"),
        )
        .filter(col("noise_readings") > 0)
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass and return one row each, even for empty input."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))


def score_detectors(flagged: DataFrame, rules: FlagRules = DEFAULT_RULES) -> DataFrame:
    """Compute the confusion matrix, precision and recall of five detectors on labelled readings."""
    anomaly = col("is_true_anomaly") == 1
    suspect = col("is_suspect") == 1
    detectors = {
        "static_limit": (above_limit(rules), TRUE_FAIL),
        "tester_fail": (col("pass_fail") == FAIL, TRUE_FAIL),
        "true_anomaly": (anomaly, TRUE_FAIL),
        "anomaly_or_suspect": (anomaly | suspect, TRUE_FAIL),
        "noise": (col("is_noise") == 1, NOISE),
    }

    def build_confusion_counts(name: str, condition: Column, label: str) -> Column:
        predicted = holds(condition)
        actual = col("anomaly_type") == label
        return struct(
            lit(name).alias("detector"),
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & actual).alias("fn"),
            count_if(~predicted & ~actual).alias("tn"),
        )

    counts = _aggregate_to_rows(
        flagged,
        [build_confusion_counts(name, *spec) for name, spec in detectors.items()],
    )
    return counts.withColumns(
        {
            "precision_rate": try_divide("tp", col("tp") + col("fp")),
            "recall_rate": try_divide("tp", col("tp") + col("fn")),
        }
    )


def sweep_rules(
    readings: DataFrame,
    frame_sizes: Sequence[int] = (10, 20, 50),
    sigmas: Sequence[float] = (2.0, 2.5, 3.0),
    rules: FlagRules = DEFAULT_RULES,
) -> DataFrame:
    """Count flags, false alarms and misses for every frame size and sigma, in one sorted pass."""
    scores = {
        f"score_{n}": spike_score(replace(rules, preceding_rows=n)) for n in frame_sizes
    }
    high_readings = (
        frame_readings(readings, max(frame_sizes))
        .filter(above_limit(rules))
        .withColumns(scores)
    )
    is_failure = col("anomaly_type") == TRUE_FAIL

    def build_metrics(preceding_rows: int, sigma: float) -> Column:
        is_spike = col(f"score_{preceding_rows}") > sigma
        is_noise = is_spike & is_isolated(rules)
        is_anomaly = is_spike & is_sustained(rules)
        return struct(
            lit(preceding_rows).alias("preceding_rows"),
            lit(float(sigma)).alias("sigma"),
            count_if(is_noise).alias("noise"),
            count_if(is_anomaly).alias("true_anomalies"),
            count_if(is_anomaly & is_failure).alias("caught_failures"),
            count_if(is_anomaly & ~is_failure).alias("false_alarms"),
            count_if(is_noise & is_failure).alias("hidden_failures"),
        )

    return _aggregate_to_rows(
        high_readings,
        [build_metrics(*params) for params in product(frame_sizes, sigmas)],
    )


def draw_audit_sample(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of ``size`` readings per machine and flag class.

    Sampling takes the smallest hashes of ``log_id``, so it is deterministic. Each chunk counts its
    readings and emits only its local top ``size`` candidates per class.
    """
    flag_class = (
        when(col("is_noise") == 1, "noise")
        .when(col("is_true_anomaly") == 1, "true_anomaly")
        .when(col("is_suspect") == 1, "suspect")
        .otherwise("unflagged")
    )
    chunks = chunk_readings(readings, rules.preceding_rows, 1)
    hashed = (
        with_flags(chunks, rules)
        .filter(col(IS_OWNED))
        .withColumns(
            {"flag_class": flag_class, "ticket": xxhash64("log_id", lit(seed))}
        )
    )

    chunk_window = Window.partitionBy(*chunks.window_keys, "flag_class")
    candidates = hashed.withColumns(
        {
            "rank": row_number().over(chunk_window.orderBy("ticket", "log_id")),
            "share": count("*").over(chunk_window),
        }
    ).filter(col("rank") <= size)

    stratum_window = Window.partitionBy("machine_id", "flag_class")
    return candidates.select(
        "machine_id",
        "flag_class",
        row_number().over(stratum_window.orderBy("ticket", "log_id")).alias("draw_no"),
        F.sum(when(col("rank") == 1, col("share")))
        .over(stratum_window)
        .alias("stratum_size"),
        "log_id",
    ).filter(col("draw_no") <= size)
