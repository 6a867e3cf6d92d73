"""Find the minutes of a series that new readings can affect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lead, lit, when

from spikesieve.functions.columns import holds
from spikesieve.schemas import SERIES_KEYS, SERIES_MINUTE_KEYS


def find_affected_minutes(
    counts: DataFrame, updated: DataFrame, preceding_rows: int
) -> DataFrame:
    """Return the minutes of each series that a recomputation must read.

    A new reading affects the flags of the previous reading and the next ``preceding_rows``
    readings. Minutes that may contain an affected reading are ``stale`` and are fully rebuilt. The
    other returned minutes only provide window frames and adjacent rows for the stale ones.

    The windows process one row per minute, so their size is bounded by the time range regardless
    of reading volume. Passing daily counts returns the affected days instead.

    Args:
        counts: Counts of ``readings`` per series and minute, including the new readings.
        updated: The series and minutes that received new readings.
    """
    markers = (
        updated.select(*SERIES_MINUTE_KEYS).distinct().withColumn("touched", lit(True))
    )
    minutes = (
        counts.join(markers.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "semi")
        .select(*SERIES_MINUTE_KEYS, "readings")
        .unionByName(markers, allowMissingColumns=True)
        .groupBy(*SERIES_MINUTE_KEYS)
        .agg(
            F.sum("readings").alias("readings"),
            holds(bool_or("touched")).alias("touched"),
        )
        .filter(col("readings") > 0)
    )

    asc_window = Window.partitionBy(*SERIES_KEYS).orderBy("window_timestamp")
    desc_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("window_timestamp"))
    end_offset = col("readings_so_far")
    start_offset = end_offset - col("readings")
    is_updated = col("touched")
    is_stale = col("stale")

    rows_since_update = start_offset - F.max(when(is_updated, end_offset)).over(
        asc_window
    )
    stale_expr = holds(
        (rows_since_update < preceding_rows) | lead(is_updated).over(asc_window)
    )
    rows_until_stale = (
        F.min(when(is_stale, start_offset)).over(desc_window) - end_offset
    )
    needed_expr = holds(
        (rows_until_stale < preceding_rows) | lead(is_stale).over(desc_window)
    )
    return (
        minutes.withColumn("readings_so_far", F.sum("readings").over(asc_window))
        .withColumn("stale", stale_expr)
        .withColumn("needed", needed_expr)
        .filter("needed")
        .select(*SERIES_MINUTE_KEYS, "stale")
    )
