"""Aggregate flagged readings into minute facts.

A *group* aggregates the readings of one minute, machine, station, channel and lot. It becomes a
*fact* if it meets the fact table's constraints; otherwise it is quarantined with a ``reason``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    md5,
    when,
    window,
)
from pyspark.sql.types import DecimalType

from spikesieve.functions.columns import any_of
from spikesieve.functions.flags import flag_columns
from spikesieve.functions.measures import exact_mean
from spikesieve.operators.scoring import flag_readings, frame_readings
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.schemas import (
    FACT_FLAG_COUNTS,
    FACT_GRAIN,
    FACT_MEASURES,
    FACT_SCHEMA,
    FACT_TEXT_LIMITS,
    FLAGS,
)

_MEASURE_TYPES = {name: FACT_SCHEMA[name].dataType for name in FACT_MEASURES}

# The fact key columns in hashing order, and the placeholder for null values.
_KEY_PARTS = ("machine_id", "channel_id", "test_station", "lot_id", "window_timestamp")
_NULL_KEY_PART = "NA"


def build_metric_key() -> Column:
    """Build a group's hash key. Parts are concatenated without separators, so keys can collide."""
    parts = (
        coalesce(col(name).cast("string"), lit(_NULL_KEY_PART)) for name in _KEY_PARTS
    )
    return md5(concat(*parts))


def with_window_timestamp(readings: DataFrame) -> DataFrame:
    """Add ``window_timestamp``, the start of the minute in which a reading was measured."""
    return readings.withColumn(
        "window_timestamp", window("measured_at", "1 minute")["start"]
    )


def downsample(flagged: DataFrame, version: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate flagged readings into keyed minute groups, including any ``extra_aggs``.

    Noise is excluded from the mean voltage only. The peak includes it, so plotting both shows
    what was filtered out.
    """
    voltage_without_noise = when(col("is_noise") == 0, col("voltage"))
    scale = {name: dtype.scale for name, dtype in _MEASURE_TYPES.items()}
    return (
        with_window_timestamp(flagged)
        .groupBy(*FACT_GRAIN)
        .agg(
            exact_mean(voltage_without_noise, scale["avg_voltage"]).alias(
                "avg_voltage"
            ),
            F.round(F.max("voltage"), scale["max_voltage"]).alias("max_voltage"),
            exact_mean(col("current_amps"), scale["avg_current"]).alias("avg_current"),
            exact_mean(col("temperature"), scale["avg_temperature"]).alias(
                "avg_temperature"
            ),
            count("*").alias("total_raw_points"),
            *(
                F.sum(flag).alias(count_col)
                for flag, count_col in zip(FLAGS, FACT_FLAG_COUNTS)
            ),
            lit(version).alias("data_version"),
            *extra_aggs,
        )
        .select(build_metric_key().alias("metric_pk"), "*")
    )


def _capacity(dtype: DecimalType) -> int:
    return 10 ** (dtype.precision - dtype.scale)


def validate_groups(
    groups: DataFrame, all_groups: DataFrame | None = None
) -> DataFrame:
    """Add a rejection ``reason``, which is null if the group meets the fact table's constraints.

    If ``groups`` is a subset of a load, pass the grain columns of the full load as ``all_groups``
    to also detect key collisions with groups outside the subset.
    """
    if all_groups is None:
        counted = groups.withColumn(
            "sharers", count("*").over(Window.partitionBy("metric_pk"))
        )
    else:
        colliding_keys = (
            all_groups.select(*FACT_GRAIN)
            .distinct()
            .groupBy(build_metric_key().alias("metric_pk"))
            .agg(count("*").alias("sharers"))
            .filter(col("sharers") > 1)
        )
        counted = groups.join(colliding_keys, "metric_pk", "left")

    too_long = any_of(length(name) > limit for name, limit in FACT_TEXT_LIMITS.items())
    overflows = any_of(
        F.abs(name) >= _capacity(dtype) for name, dtype in _MEASURE_TYPES.items()
    )
    reason = (
        when(col("sharers") > 1, "key_collision")
        .when(too_long, "text_too_long")
        .when(overflows, "overflow")
    )
    return counted.withColumn("reason", reason).drop("sharers")


def build_minute_groups(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Flag, downsample and validate readings."""
    return validate_groups(downsample(flag_readings(readings, rules), rules.version))


def find_invalid_groups(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Return the groups that a load would quarantine, usually without sorting any series.

    Flags affect validation only through the mean voltage. The mean can overflow without the peak
    overflowing only if there is a large negative voltage, so flagging is skipped otherwise.
    """
    if readings.filter(
        col("voltage") < 1 - _capacity(_MEASURE_TYPES["avg_voltage"])
    ).isEmpty():
        flagged = readings.withColumns(dict.fromkeys(FLAGS, lit(0)))
    else:
        flagged = flag_readings(readings, rules)
    rejected = select_rejected_groups(
        validate_groups(downsample(flagged, rules.version))
    )
    return rejected.select(*FACT_GRAIN, "metric_pk", "total_raw_points", "reason")


def recompute_minute_groups(
    readings: DataFrame, new: FlagRules, old: FlagRules
) -> DataFrame:
    """Like ``build_minute_groups`` with new rules, adding ``old_noise`` and ``old_anomalies``."""
    old_flags = flag_columns(old)
    flagged = frame_readings(
        readings, max(new.preceding_rows, old.preceding_rows)
    ).withColumns(
        {
            **flag_columns(new),
            "old_noise": old_flags["is_noise"],
            "old_anomalies": old_flags["is_true_anomaly"],
        }
    )
    old_counts = (F.sum(name).alias(name) for name in ("old_noise", "old_anomalies"))
    return validate_groups(downsample(flagged, new.version, *old_counts))


def select_valid_facts(groups: DataFrame) -> DataFrame:
    """Return the groups that passed validation, cast to the fact table's column types."""
    return (
        groups.filter(col("reason").isNull())
        .withColumns(
            {name: col(name).try_cast(dtype) for name, dtype in _MEASURE_TYPES.items()}
        )
        .drop("reason")
    )


def select_rejected_groups(groups: DataFrame) -> DataFrame:
    """Return the groups that failed validation and should be quarantined."""
    return groups.filter(col("reason").isNotNull())
