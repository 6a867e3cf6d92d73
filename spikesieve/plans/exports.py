"""Jobs that export CSV files for use outside the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from spikesieve.functions.columns import total
from spikesieve.schemas import FACT_SCHEMA, LOG_FIELDS
from spikesieve.session import cached
from spikesieve.sources.csv_files import read_export, write_export

# Maps log column names to CSV header names where they differ.
_HEADER_NAMES = {"timestamp_text": "timestamp", "current_amps": "current"}


class SnapshotMismatchError(RuntimeError):
    """An exported snapshot's control totals do not match those of its source table."""


def export_logs(logs: DataFrame, target: str) -> DataFrame:
    """Export logs in the loader's CSV format and return the rows read back from the files."""
    export_df = logs.select(*LOG_FIELDS).withColumnsRenamed(_HEADER_NAMES)
    write_export(export_df, target)
    return read_export(logs.sparkSession, target, export_df.schema).toDF(*LOG_FIELDS)


def control_totals(facts: DataFrame) -> DataFrame:
    """Compute per-date control totals for reconciling a copy of the facts.

    A CSV round trip turns an empty machine ID into null, so both count as the same machine.
    """
    return facts.groupBy(col("window_timestamp").cast("date").alias("work_date")).agg(
        count("*").alias("fact_rows"),
        count_distinct(coalesce("machine_id", lit(""))).alias("machines"),
        total("total_raw_points").alias("total_raw_points"),
        total("is_noise_intercepted").alias("noise_total"),
        total("is_true_anomaly_triggered").alias("anomaly_total"),
        total("is_fn_suspect_flagged").alias("suspect_total"),
        (total("avg_voltage") * 1000).cast("long").alias("millivolt_sum"),
    )


def export_snapshot(facts: DataFrame, target: str) -> DataFrame:
    """Export all facts as CSV, partitioned by date, and return the verified control totals.

    Facts are written to ``{target}/facts`` and totals to ``{target}/control_totals``.

    Raises:
        SnapshotMismatchError: If the totals of the exported files differ from the table's.
    """
    spark = facts.sparkSession
    timestamp_casts = {
        name: col(name).cast("string") for name in ("window_timestamp", "updated_at")
    }
    dated_df = facts.withColumn("work_date", col("window_timestamp").cast("date"))
    export_df = dated_df.hint("rebalance", "work_date").withColumns(timestamp_casts)
    write_export(export_df, f"{target}/facts", "work_date")

    with cached(
        control_totals(read_export(spark, f"{target}/facts", FACT_SCHEMA))
    ) as totals:
        combined_totals = totals.union(control_totals(facts))
        mismatch = (
            combined_totals.groupBy(*totals.columns)
            .count()
            .filter(col("count") != 2)
            .first()
        )
        if mismatch:
            raise SnapshotMismatchError(f"the snapshot differs on {mismatch.work_date}")
        write_export(totals, f"{target}/control_totals")
    return read_export(spark, f"{target}/control_totals", totals.schema)
