"""Find runs of consecutive readings that meet a condition (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, when

from spikesieve.functions.columns import holds
from spikesieve.operators.chunks import CHUNK, IS_OWNED, SeriesChunks


def at_run_end(value: Column) -> Column:
    """Return ``value`` on a run's last reading only, for use in the ``maxima`` of ``find_runs``."""
    return when(col("ends_run"), value)


def find_runs(
    chunks: SeriesChunks,
    df: DataFrame,
    condition: Column,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each maximal run of consecutive readings that meet a condition.

    Each run has its series keys, ``first_log_id``, ``started_at``, ``ended_at``, a count of
    ``readings``, and the given ``sums`` and ``maxima``. Run segments are aggregated per chunk and
    then merged, so a run may span the whole series.

    Args:
        chunks: Readings with at least one row of context on either side.
        df: ``chunks.rows``, with any additional columns that the other arguments need.
    """
    is_start = col("starts_run")
    is_end = col("ends_run")
    sums = {"readings": lit(1), **(sums or {})}
    maxima = {
        "first_log_id": when(is_start, col("log_id")),
        "started_at": when(is_start, col("measured_at")),
        "ended_at": when(is_end, col("measured_at")),
        **(maxima or {}),
    }

    in_run = holds(condition)
    cumulative_window = chunks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary_flags = {
        "starts_run": ~lag(in_run, default=False).over(chunks.window),
        "ends_run": ~lead(in_run, default=False).over(chunks.window),
    }
    segments = (
        df.withColumns(boundary_flags)
        .filter(col(IS_OWNED) & in_run)
        .withColumn("piece", count_if(is_start).over(cumulative_window))
        .groupBy(*chunks.chunk_keys, "piece")
        .agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
            *(F.max(expr).alias(name) for name, expr in maxima.items()),
        )
    )
    if not chunks.is_cut:
        return segments.drop(CHUNK, "piece")

    # Only incomplete segments, at most two per chunk, share a series-wide window partition.
    is_complete = col("started_at").isNotNull() & col("ended_at").isNotNull()
    merge_window = Window.partitionBy(*chunks.keys, "whole_in").orderBy(CHUNK, "piece")
    return (
        segments.withColumn("whole_in", when(is_complete, col(CHUNK)))
        .withColumn("run", count("started_at").over(merge_window))
        .groupBy(*chunks.keys, "whole_in", "run")
        .agg(*(F.sum(n).alias(n) for n in sums), *(F.max(n).alias(n) for n in maxima))
        .drop("whole_in", "run")
    )
