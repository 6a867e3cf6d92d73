"""Validate and clean ingested log rows to produce readings.

A *reading* is a log row with a machine, a channel and a valid timestamp. Every other row is
rejected with a reason, so the two sets together account for all ingested rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from spikesieve.functions.columns import all_of, with_pushdown_barrier
from spikesieve.functions.measures import is_disconnected, clean_measure
from spikesieve.functions.times import parse_time
from spikesieve.schemas import MEASURES, SERIES_KEYS


def with_measured_at(logs: DataFrame) -> DataFrame:
    """Add ``measured_at``, which is null where the logged timestamp is invalid."""
    return logs.withColumn(
        "measured_at", with_pushdown_barrier(parse_time(col("timestamp_text")))
    )


def is_reading() -> Column:
    """Check that a row from ``with_measured_at`` has non-null series keys and timestamp."""
    return all_of(col(name).isNotNull() for name in (*SERIES_KEYS, "measured_at"))


def clean_logs(logs: DataFrame) -> DataFrame:
    """Filter to valid readings and replace disconnected or non-finite measures with nulls.

    Adds ``measured_at`` and ``disconnected``. All other columns pass through unchanged.
    """
    return (
        with_measured_at(logs)
        .filter(is_reading())
        .withColumn("disconnected", is_disconnected())
        .withColumns({name: clean_measure(col(name)) for name in MEASURES})
    )


def get_rejected_logs(logs: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with the first ``reason`` that applies."""
    reason = (
        when(col("timestamp_text").isNull(), "no_timestamp")
        .when(col("measured_at").isNull(), "bad_timestamp")
        .when(col("machine_id").isNull(), "no_machine")
        .otherwise("no_channel")
    )
    return (
        with_measured_at(logs)
        .filter(~is_reading())
        .select(*logs.columns, reason.alias("reason"))
    )
