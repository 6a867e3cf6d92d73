"""Column expressions that apply the flag rules to a reading and its neighbouring voltages.

They read ``voltage``, ``prev_volt``, ``next_volt`` and ``earlier_volts`` (most recent first), which
``operators.scoring.with_frames`` provides.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from spikesieve.functions.columns import holds
from spikesieve.rules import FlagRules


def rolling_z_score(preceding_rows: int) -> Column:
    """Return the z-score of a non-null voltage in its window frame, or 0 if the frame is constant.

    Voltages are centred on the current reading before summing, for numerical stability.
    """
    voltage = col("voltage")
    preceding = F.slice("earlier_volts", 1, preceding_rows)

    def sum_over_deltas(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            preceding, lit(0.0), lambda acc, x: coalesce(acc + term(voltage - x), acc)
        )

    def z_score(sums: Column) -> Column:
        deviation = sums.linear / sums.n
        return deviation / sqrt((sums.square - sums.linear * deviation) / (sums.n - 1))

    frame_sums = struct(
        (size(array_compact(preceding)) + 1).alias("n"),
        sum_over_deltas(lambda delta: delta).alias("linear"),
        sum_over_deltas(lambda delta: delta * delta).alias("square"),
    )
    has_variance = (array_min(preceding) < voltage) | (array_max(preceding) > voltage)
    # Wrap the sums in a single-element array so that each is evaluated only once.
    return when(has_variance, transform(array(frame_sums), z_score)[0]).otherwise(0.0)


def above_limit(rules: FlagRules) -> Column:
    """Check whether the voltage exceeds the fixed voltage limit."""
    return col("voltage") > rules.voltage_limit


def spike_score(rules: FlagRules) -> Column:
    """Return the absolute z-score, computed only for the few readings above the voltage limit."""
    return when(above_limit(rules), F.abs(rolling_z_score(rules.preceding_rows)))


def is_isolated(rules: FlagRules) -> Column:
    """Check whether both adjacent voltages are non-null and below the neighbour limit."""
    limit = rules.neighbour_limit
    return (col("prev_volt") < limit) & (col("next_volt") < limit)


def is_sustained(rules: FlagRules) -> Column:
    """Check whether at least one adjacent voltage is at or above the neighbour limit."""
    return greatest("prev_volt", "next_volt") >= rules.neighbour_limit


def is_suspect(rules: FlagRules) -> Column:
    """Check whether a reading within the limit may be a missed fault. Uses only the current row."""
    return (
        col("voltage").between(rules.suspect_voltage, rules.voltage_limit)
        & (col("temperature") > rules.suspect_temperature)
        & (col("test_duration_ms") > rules.suspect_duration_ms)
    )


def flag_columns(rules: FlagRules) -> dict[str, Column]:
    """Return the three 0/1 flag expressions, keyed by column name."""
    is_spike = spike_score(rules) > rules.sigma
    conditions = {
        "is_noise": is_isolated(rules) & is_spike,
        "is_true_anomaly": is_sustained(rules) & is_spike,
        "is_suspect": is_suspect(rules),
    }
    return {
        name: holds(condition).cast("int") for name, condition in conditions.items()
    }


def flag_totals(prefix: str = "") -> list[Column]:
    """Return aggregates that count the noise readings, true anomalies and suspects in a group."""
    return [
        F.sum("is_noise").alias(f"{prefix}noise"),
        F.sum("is_true_anomaly").alias(f"{prefix}true_anomalies"),
        F.sum("is_suspect").alias(f"{prefix}suspects"),
    ]
