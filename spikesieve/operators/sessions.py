"""Gap-based sessionisation.

Rows in the same time bucket always share a session when the bucket width is the maximum gap.
Callers pre-aggregate to such buckets, so the window size is bounded by time range, not row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def assign_session_numbers(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``session_no`` to intervals (``started_at``, ``ended_at``).

    A gap longer than ``max_gap`` starts a new session.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("started_at") > max_previous_end + max_gap
        )
        .withColumn("session_no", count_if("after_pause").over(window))
        .drop("after_pause")
    )
