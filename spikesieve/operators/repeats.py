"""Deduplicate rows that are delivered to the landing table more than once.

A duplicate can have the same ``log_id`` (a resent batch) or a new one (a tester's retry). Rows are
the same *measurement* if all their log fields match under null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, min_by, xxhash64

from spikesieve.operators.joins import join_lookup
from spikesieve.schemas import LOG_FIELDS, LOG_SCHEMA
from spikesieve.scratch import is_small_input
from spikesieve.task_sizes import estimate_count_and_skew, compute_task_count


def find_new_logs(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated batch rows whose ``log_id`` is not yet in the landing table.

    Existing IDs are first narrowed to those in the batch, using a range filter pushed down to the
    Parquet statistics and then a semi join, so a small batch does not shuffle the landing table.
    """
    min_id, max_id = batch.agg(F.min("log_id"), F.max("log_id")).first()
    candidate_ids = existing.select("log_id").filter(
        col("log_id").between(min_id, max_id)
    )
    logs = deduplicate_logs(batch)
    matched_ids = join_lookup(
        candidate_ids, logs.select("log_id"), "log_id", how="semi"
    ).distinct()
    return join_lookup(logs, matched_ids, "log_id", how="anti")


def aggregate_duplicates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``groupBy(*keys).agg(*aggregates)``, but tuned for mostly unique keys.

    Map-side aggregation of such keys saves nothing and holds a whole file split in memory, so rows
    are first repartitioned into tasks of bounded size. Only hot keys, which would overload a task,
    are aggregated map-side. Sampling determines the task count and hot keys but does not affect
    the result. Large input is read more than once, so it must be deterministic.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    if is_small_input(df):
        return aggregate(df)
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    row_count, hot_hashes = estimate_count_and_skew(df, key_hash)
    num_tasks = max(
        compute_task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    result = aggregate(
        df.filter(~key_hash.isin(hot_hashes)).repartition(num_tasks, *keys)
    )
    return (
        result.union(aggregate(df.filter(key_hash.isin(hot_hashes))))
        if hot_hashes
        else result
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Keep one row per ``log_id``."""
    fields = (first(name).alias(name) for name in logs.columns if name != "log_id")
    return aggregate_duplicates(logs, ["log_id"], *fields).select(*logs.columns)


def deduplicate_measurements(logs: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``log_id`` per measurement, and count its ``copies``."""
    return aggregate_duplicates(
        logs,
        LOG_FIELDS,
        F.min("log_id").alias("log_id"),
        min_by("received_at", "log_id").alias("received_at"),
        count("*").alias("copies"),
    ).select(*LOG_SCHEMA.names, "copies")
