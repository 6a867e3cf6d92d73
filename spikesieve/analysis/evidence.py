"""Evidence from outside a reading's window frame that supports or explains its flag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    struct,
    try_divide,
)

from spikesieve.functions.columns import all_of, holds
from spikesieve.functions.flags import above_limit, is_suspect, is_sustained
from spikesieve.operators.distributions import exact_quantiles, value_counts
from spikesieve.operators.nearby import count_in_time_range
from spikesieve.operators.scoring import flag_readings
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.schemas import READING_KEYS, SERIES_KEYS

# Maps each measure that rises with a hardware fault to its ratio-to-median output column.
_RATIO_COLUMNS = {
    "current_amps": "current_ratio",
    "temperature": "temperature_ratio",
    "test_duration_ms": "duration_ratio",
}


def find_recurring_suspects(
    readings: DataFrame,
    rules: FlagRules = DEFAULT_RULES,
    lookback: timedelta = timedelta(minutes=10),
    min_suspects: int = 3,
) -> DataFrame:
    """Return suspect readings whose channel has at least ``min_suspects`` within ``lookback``.

    The count includes the reading itself. Many ``recent_units`` suggest a problem with the channel;
    a single one suggests a problem with the unit under test.
    """
    suspects = readings.filter(is_suspect(rules)).select(
        *READING_KEYS, "wafer_id_unit_id"
    )
    suspect_counts = count_in_time_range(
        suspects, SERIES_KEYS, "wafer_id_unit_id", lookback, timedelta(0)
    )
    return suspect_counts.filter(col("nearby_rows") >= min_suspects).select(
        *READING_KEYS,
        col("nearby_rows").alias("recent_suspects"),
        col("nearby_values").alias("recent_units"),
    )


def count_simultaneous_noise(
    flagged: DataFrame, tolerance: timedelta = timedelta(milliseconds=50)
) -> DataFrame:
    """For each noise reading, count the machine's other channels with noise within ``tolerance``.

    Interference affects several channels at once; a sensor glitch affects only its own channel.
    """
    noise = flagged.filter(col("is_noise") == 1).select(*READING_KEYS)
    other_channels = col("nearby_values") - 1
    return count_in_time_range(
        noise, ["machine_id"], "channel_id", tolerance, tolerance
    ).select(
        *READING_KEYS,
        other_channels.alias("other_channels"),
        (other_channels > 0).alias("machine_wide"),
    )


def corroborate_high_voltages(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES, min_ratio: float = 1.25
) -> DataFrame:
    """Compare each high-voltage reading's current, temperature and test time to channel medians.

    A reading is ``corroborated`` if it is sustained and all three exceed ``min_ratio`` times their
    median.
    """
    medians = exact_quantiles(
        value_counts(readings, SERIES_KEYS, list(_RATIO_COLUMNS)),
        SERIES_KEYS,
        median=0.5,
    )
    channel_medians = medians.groupBy(*SERIES_KEYS).agg(
        map_from_entries(collect_list(struct("measure", "median"))).alias("usual")
    )
    ratios = {
        ratio_col: F.round(try_divide(measure, col("usual")[measure]), 6)
        for measure, ratio_col in _RATIO_COLUMNS.items()
    }
    is_corroborated = holds(
        is_sustained(rules) & all_of(col(name) > min_ratio for name in ratios)
    )
    return (
        flag_readings(readings, rules)
        .filter(above_limit(rules))
        .join(channel_medians, list(SERIES_KEYS), "left")
        .withColumns(ratios)
        .select(
            "log_id",
            *SERIES_KEYS,
            *ratios,
            is_corroborated.alias("corroborated"),
            "is_true_anomaly",
        )
    )
