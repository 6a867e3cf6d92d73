"""Joins that keep tasks balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from spikesieve.functions.columns import with_pushdown_barrier
from spikesieve.scratch import is_small_input
from spikesieve.task_sizes import (
    estimate_count_and_skew,
    get_rows_per_task,
    compute_task_count,
)


def join_summary(
    rows: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, allowing hot keys to be split across tasks.

    Spark would run the final aggregation in the join's stage, but adaptive query execution only
    splits a skewed join that reads directly from two shuffles. Recomputing a join key forces a
    separate shuffle for the summary. A small summary is still broadcast.
    """
    rekeyed_summary = summary.withColumn(keys[0], with_pushdown_barrier(col(keys[0])))
    return rows.join(rekeyed_summary, list(keys), how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with one row per key, keeping task sizes bounded.

    Unless Spark broadcasts the lookup, it sorts both sides using one task per lookup partition,
    so the lookup is repartitioned for their combined size. Rows with hot keys use a broadcast join
    to avoid a shuffle. Sampling determines the task count and hot keys but does not affect the
    result. Large input is read more than once, so it must be deterministic.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
    """
    spark, join_keys = rows.sparkSession, list(keys)
    if is_small_input(rows) and is_small_input(lookup):
        return rows.join(lookup, join_keys, how)
    # Equal keys have equal hashes only if they have the same type on both sides.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    row_count, hot_hashes = estimate_count_and_skew(rows, key_hash)
    key_count = lookup.count()
    if (num_tasks := compute_task_count(spark, row_count + key_count)) == 1:
        return rows.join(lookup, join_keys, how)

    repartitioned = lookup.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism), *keys
    )
    if key_count > get_rows_per_task(spark):
        # Force a sort-merge join: Spark broadcasts based on file size, and keys compress very well.
        repartitioned = repartitioned.hint("merge")
    if not hot_hashes:
        return rows.join(repartitioned, join_keys, how)
    is_hot_key = key_hash.isin(hot_hashes)
    hot_joined = rows.filter(is_hot_key).join(
        broadcast(lookup.filter(is_hot_key)), join_keys, how
    )
    return (
        rows.filter(~is_hot_key).join(repartitioned, join_keys, how).union(hot_joined)
    )
