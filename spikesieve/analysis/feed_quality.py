"""Data quality metrics for the log feed: completeness, latency and duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from spikesieve.functions.columns import total
from spikesieve.functions.flags import flag_totals
from spikesieve.functions.measures import is_disconnected
from spikesieve.functions.times import MICROSECOND, elapsed
from spikesieve.operators.cleaning import clean_logs, is_reading, with_measured_at
from spikesieve.operators.facts import with_window_timestamp
from spikesieve.operators.repeats import deduplicate_measurements
from spikesieve.operators.scoring import flag_readings
from spikesieve.rules import LATE_ARRIVAL_THRESHOLD, DEFAULT_RULES, FlagRules
from spikesieve.schemas import FACT_GRAIN, FLAG_INPUTS
from spikesieve.scratch import materialize_if_large


def summarise_daily_feed_quality(
    logs: DataFrame, late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count rejects, disconnects, untraceable rows and late readings per machine and day."""
    delay = when(is_reading(), elapsed(col("measured_at"), col("received_at")))
    return (
        with_measured_at(logs)
        .withColumn("delay_us", delay)
        .groupBy("machine_id", col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("landed_rows"),
            count_if(~is_reading()).alias("rejected_rows"),
            count_if(is_disconnected()).alias("disconnect_rows"),
            count_if(isnull("lot_id") | isnull("wafer_id_unit_id")).alias(
                "untraced_rows"
            ),
            count_if(col("delay_us") > late_threshold // MICROSECOND).alias(
                "late_readings"
            ),
            F.max("delay_us").alias("max_delay_us"),
        )
    )


def reconcile(readings: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile reading counts against the stored facts per machine and day.

    Days with no readings are excluded because their logs are no longer retained.
    """
    landed, stored = col("landed"), col("stored")
    landed_counts = with_window_timestamp(readings).select(
        *FACT_GRAIN, lit(1).alias("landed")
    )
    stored_counts = facts.select(*FACT_GRAIN, col("total_raw_points").alias("stored"))
    daily_counts = (
        landed_counts.unionByName(stored_counts, allowMissingColumns=True)
        .groupBy(*FACT_GRAIN)
        .agg(F.sum(landed).alias("landed"), F.sum(stored).alias("stored"))
        .groupBy("machine_id", col("window_timestamp").cast("date").alias("work_date"))
        .agg(
            total(landed).alias("readings"),
            total(stored).alias("stored_points"),
            count_if(landed == stored).alias("matched_groups"),
            count_if(landed != stored).alias("differing_groups"),
            count_if(stored.isNull()).alias("unloaded_groups"),
            count_if(landed.isNull()).alias("orphan_groups"),
        )
    )
    # Each window partition has only one row per machine.
    has_readings = F.max("readings").over(Window.partitionBy("work_date")) > 0
    return (
        daily_counts.withColumn("measured", has_readings)
        .filter("measured")
        .drop("measured")
    )


def measure_duplicate_impact(
    logs: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Count readings and flags per machine before and after deduplicating tester retries.

    A duplicated spike looks like consecutive high readings, so a retry can cause noise to be
    flagged as a true anomaly.
    """

    def count_by_machine(readings: DataFrame, prefix: str) -> DataFrame:
        by_machine = flag_readings(readings, rules).groupBy("machine_id")
        return by_machine.agg(
            count("*").alias(f"{prefix}readings"), *flag_totals(prefix)
        )

    deduplicated = materialize_if_large(
        clean_logs(deduplicate_measurements(logs)).select(*FLAG_INPUTS), "distinct"
    )
    return count_by_machine(clean_logs(logs), "").join(
        count_by_machine(deduplicated, "distinct_"), "machine_id"
    )
