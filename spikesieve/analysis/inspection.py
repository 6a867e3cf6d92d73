"""Queries for inspecting the landing and fact tables after a load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, zeroifnull

from spikesieve.functions.measures import decimal_mean
from spikesieve.operators.distributions import (
    describe_values,
    exact_quantiles,
    value_counts,
)
from spikesieve.schemas import FACT_GRAIN, FACT_ORDER, MEASURES


def get_table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows and columns of each named table."""
    sizes = (
        table.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, sizes)


def preview_logs(logs: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``log_id``.

    The upper bound is found first by scanning only ``log_id``. Filtering on it then lets Parquet
    statistics skip nearly all data in the other columns.
    """
    lowest_ids = logs.select("log_id").orderBy("log_id").limit(num_rows)
    (max_log_id,) = lowest_ids.agg(F.max("log_id")).first()
    return logs.filter(col("log_id") <= max_log_id).orderBy("log_id").limit(num_rows)


def count_labels(logs: DataFrame) -> DataFrame:
    """Count rows by label, most frequent first."""
    counts = logs.groupBy("anomaly_type").agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), "anomaly_type")


def profile_measures(logs: DataFrame) -> DataFrame:
    """Profile the finite values of each measure: count, mean, stddev, min, max and quartiles."""
    counts = value_counts(logs, [], MEASURES)
    quartiles = exact_quantiles(counts, [], p25=0.25, p50=0.5, p75=0.75)
    measures = logs.sparkSession.range(1).select(
        explode(lit(list(MEASURES))).alias("measure")
    )
    stats = describe_values(counts, ["measure"]).join(quartiles, "measure")
    return measures.join(stats, "measure", "left").select(
        "measure",
        zeroifnull("value_count").alias("value_count"),
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def summarise_machines(facts: DataFrame) -> DataFrame:
    """Sum readings and flags per machine. Clean voltage is the unweighted mean of minute means."""
    return (
        facts.groupBy("machine_id")
        .agg(
            F.sum("total_raw_points").alias("total_raw_points"),
            F.sum("is_noise_intercepted").alias("noise_intercepted"),
            F.sum("is_true_anomaly_triggered").alias("true_anomaly_triggered"),
            F.sum("is_fn_suspect_flagged").alias("fn_suspect_flagged"),
            decimal_mean("avg_voltage").alias("avg_clean_voltage"),
        )
        .orderBy("machine_id")
    )


def list_anomaly_minutes(facts: DataFrame) -> DataFrame:
    """List the facts with true anomalies, oldest first."""
    anomaly_count = col("is_true_anomaly_triggered")
    return (
        facts.filter(anomaly_count > 0)
        .orderBy(*FACT_ORDER)
        .select(
            *FACT_GRAIN, "avg_voltage", "max_voltage", "avg_temperature", anomaly_count
        )
    )


def list_noise_minutes(facts: DataFrame) -> DataFrame:
    """List the facts in which noise was intercepted, oldest first."""
    noise_count = col("is_noise_intercepted")
    dimension_cols = ("window_timestamp", "machine_id", "channel_id", "lot_id")
    noise_facts = facts.filter(noise_count > 0).orderBy(*FACT_ORDER)
    return noise_facts.select(
        *dimension_cols, noise_count, "avg_voltage", "max_voltage"
    )
