"""Counts over a sliding time window, without a range self-join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from spikesieve.functions.times import MICROSECOND, time_bucket
from spikesieve.operators.chunks import with_running_sums
from spikesieve.scratch import materialize, materialize_if_large


def count_in_time_range(
    readings: DataFrame,
    keys: Sequence[str],
    value_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Count rows and distinct values per key in a window from ``before`` to ``after`` each reading.

    Adds ``nearby_rows``, which includes the reading itself, and ``nearby_values``, the number of
    distinct non-null values in ``value_col``. Both window bounds are inclusive.

    Uses a sweep line: each row and each value is in range for a time interval, which is converted
    to +1 and -1 events whose running sum is the count. The work is linear at any reading density.
    """
    readings = materialize(readings, "nearby")
    time = col("measured_at")
    ttl = before + MICROSECOND

    def event(timestamp: Column, rows: int = 0, values: int = 0) -> Column:
        deltas = lit(rows).alias("row_step"), lit(values).alias("value_step")
        return struct(timestamp.alias("measured_at"), *deltas)

    row_events = array(
        event(time - after, rows=1), event(time), event(time + ttl, rows=-1)
    )

    # A value's intervals overlap within a time bucket, so they are merged. Across buckets, each
    # interval is clipped to start no earlier than the previous one ends.
    buckets = (
        readings.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col, time_bucket(time, ttl + after).alias("cell"))
        .agg((F.min(time) - after).alias("enters"), (F.max(time) + ttl).alias("leaves"))
    )
    next_bucket = (col("cell") + 1).alias("cell")
    previous = buckets.select(
        *keys, value_col, next_bucket, col("leaves").alias("covered_until")
    )
    intervals = buckets.join(previous, [*keys, value_col, "cell"], "left").withColumn(
        "enters", greatest("enters", "covered_until")
    )
    value_events = array(
        event(col("enters"), values=1), event(col("leaves"), values=-1)
    )

    events = (
        readings.select(*keys, inline(row_events))
        .union(intervals.select(*keys, inline(value_events)))
        .groupBy(*keys, "measured_at")
        .agg(
            F.sum("row_step").alias("row_step"), F.sum("value_step").alias("value_step")
        )
    )
    counts = with_running_sums(
        materialize_if_large(events, "steps"),
        keys,
        ["measured_at"],
        nearby_rows=col("row_step"),
        nearby_values=col("value_step"),
    )
    return readings.join(counts.drop("row_step", "value_step"), [*keys, "measured_at"])
