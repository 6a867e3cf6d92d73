"""Rolling statistics and anomaly flags for each time series.

A *series* is the readings of one machine and channel, ordered by time and then by a tie-breaker.
It does not reset at lot, station or day boundaries, or after gaps in time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lag,
    lead,
    lit,
    stddev_samp,
    struct,
    when,
)

from spikesieve.functions.flags import flag_columns
from spikesieve.operators.chunks import SeriesChunks
from spikesieve.rules import SINGLE_SAMPLE_STDDEV, DEFAULT_RULES, FlagRules
from spikesieve.schemas import SERIES_KEYS


def in_series_order(readings: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the readings with any required sort columns added, and the sort column names.

    Timestamp ties are broken by ``log_id``. Rows loaded from CSV have no ``log_id``, so they sort
    by voltage, station and lot with nulls last, which keeps facts independent of file order.
    ``line_id`` breaks any remaining ties.
    """
    if "log_id" in readings.columns:
        return readings, ("measured_at", "log_id")
    sort_fields = []
    for name in ("voltage", "test_station", "lot_id"):
        sort_fields += [col(name).isNull().alias(f"no_{name}"), name]
    return readings.withColumn("content", struct(*sort_fields)), (
        "measured_at",
        "content",
        "line_id",
    )


def chunk_readings(
    readings: DataFrame, preceding_rows: int, following_rows: int
) -> SeriesChunks:
    """Split each series into chunks that overlap by ``preceding_rows`` and ``following_rows``."""
    sortable_df, order_cols = in_series_order(readings)
    return SeriesChunks(
        sortable_df, SERIES_KEYS, order_cols, preceding_rows, following_rows
    )


def with_frames(chunks: SeriesChunks, preceding_rows: int) -> DataFrame:
    """Add the lag and lead voltages used by the flag rules, keeping the context rows.

    Lag lookups are much cheaper than a sliding aggregate, which Spark recomputes for every row,
    and let the statistics be computed only for the few readings that need them.
    """
    lagged_voltages = (
        lag("voltage", n).over(chunks.window) for n in range(1, preceding_rows + 1)
    )
    return chunks.rows.withColumns(
        {
            "earlier_volts": array(*lagged_voltages),
            "prev_volt": lag("voltage").over(chunks.window),
            "next_volt": lead("voltage").over(chunks.window),
        }
    )


def with_flags(chunks: SeriesChunks, rules: FlagRules) -> DataFrame:
    """Add lag and lead voltages and flags, keeping the context rows for later window functions."""
    return with_frames(chunks, rules.preceding_rows).withColumns(flag_columns(rules))


def frame_readings(readings: DataFrame, preceding_rows: int) -> DataFrame:
    """Add lag and lead voltages so that several rule sets can be evaluated in one pass."""
    chunks = chunk_readings(readings, preceding_rows, 1)
    return chunks.own_rows(with_frames(chunks, preceding_rows))


def flag_readings(readings: DataFrame, rules: FlagRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_noise``, ``is_true_anomaly``, ``is_suspect`` and the previous and next voltages."""
    framed_df = frame_readings(readings, rules.preceding_rows)
    return framed_df.withColumns(flag_columns(rules)).drop("earlier_volts")


def flag_readings_with_position(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``flag_readings``, but also add each reading's 1-based ``position`` in its series."""
    chunks = chunk_readings(readings, rules.preceding_rows, 1)
    numbered_df = chunks.running_sum(
        with_frames(chunks, rules.preceding_rows), position=lit(1)
    )
    return (
        chunks.own_rows(numbered_df)
        .withColumns(flag_columns(rules))
        .drop("earlier_volts")
    )


def score_readings(readings: DataFrame, rules: FlagRules = DEFAULT_RULES) -> DataFrame:
    """Add ``rolling_avg``, ``rolling_std``, ``z_score`` and the previous and next voltages.

    A null voltage counts towards the window frame size but is excluded from the statistics. The
    z-score is 0 when the standard deviation is 0.
    """
    chunks = chunk_readings(readings, rules.preceding_rows, 1)
    rolling_window = chunks.window.rowsBetween(-rules.preceding_rows, 0)
    stats_df = chunks.rows.withColumns(
        {
            "rolling_avg": avg("voltage").over(rolling_window),
            "rolling_std": coalesce(
                stddev_samp("voltage").over(rolling_window), lit(SINGLE_SAMPLE_STDDEV)
            ),
            "prev_volt": lag("voltage").over(chunks.window),
            "next_volt": lead("voltage").over(chunks.window),
        }
    )
    stddev = col("rolling_std")
    diff_from_mean = col("voltage") - col("rolling_avg")
    z_score = when(stddev != 0, diff_from_mean / stddev).otherwise(0.0)
    return chunks.own_rows(stats_df).withColumn("z_score", z_score)
