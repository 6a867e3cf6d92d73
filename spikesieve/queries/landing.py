"""Queries on deliveries and the landing table."""

from pyspark.sql import DataFrame, SparkSession

from spikesieve.analysis import feed_quality, inspection
from spikesieve.operators.cleaning import get_rejected_logs
from spikesieve.operators.lines import (
    find_resent_files,
    parse_lines,
    select_rejected_lines,
)
from spikesieve.plans.exports import export_logs
from spikesieve.plans.landing import (
    load_landing,
    merge_resent_logs,
    write_delivery_audit,
)
from spikesieve.queries.inputs import prepare_delivery, logs_of
from spikesieve.scratch import create_scratch_folder
from spikesieve.sources import tables
from spikesieve.sources.landing_table import read_landed_lines


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files without cleaning and return the landing table."""
    scratch_dir = create_scratch_folder(spark, "landing")
    load_landing(
        spark,
        prepare_delivery(spark, data_dir),
        f"{scratch_dir}/landing",
        f"{scratch_dir}/quarantine",
    )
    return read_landed_lines(spark, f"{scratch_dir}/landing").drop("line_id")


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their source location and rejection reason."""
    rejected_df = select_rejected_lines(
        parse_lines(tables.read_table(spark, data_dir, tables.FILE_LINES))
    )
    return tables.replace_table(
        rejected_df.distinct(), create_scratch_folder(spark, "quarantine")
    )


def landing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file in the delivery against the row count in the sender's manifest."""
    lines = tables.read_table(spark, data_dir, tables.FILE_LINES)
    manifest = tables.read_table(spark, data_dir, tables.ANNOUNCED_FILES)
    return write_delivery_audit(lines, manifest, create_scratch_folder(spark, "audit"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file under a new ID."""
    return find_resent_files(tables.read_table(spark, data_dir, tables.FILE_LINES))


def landing_resend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late batch with the landing table, deduplicating measurements."""
    batch = tables.read_table(spark, data_dir, tables.LATE_LOGS)
    return merge_resent_logs(
        logs_of(spark, data_dir), batch, create_scratch_folder(spark, "merged")
    )


def raw_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs as CSV and return the rows read back from the files."""
    return export_logs(logs_of(spark, data_dir), create_scratch_folder(spark, "export"))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw log rows that lack a valid timestamp, a machine ID or a channel ID."""
    rejected_df = get_rejected_logs(logs_of(spark, data_dir))
    quarantined_df = tables.replace_table(
        rejected_df, create_scratch_folder(spark, "quarantine")
    )
    return quarantined_df.select(
        "log_id", "timestamp_text", "machine_id", "channel_id", "reason"
    )


def raw_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the landing table."""
    return inspection.preview_logs(logs_of(spark, data_dir))


def anomaly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw log rows by label."""
    return inspection.count_labels(logs_of(spark, data_dir))


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three raw measures with exact quartiles, including disconnect readings."""
    return inspection.profile_measures(logs_of(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the landing and fact tables."""
    paths = {
        name: tables.table_path(data_dir, name)
        for name in (tables.RAW_LOGS, tables.FACTS)
    }
    return inspection.get_table_sizes(
        {name: spark.read.parquet(path) for name, path in paths.items()}
    )


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejects, disconnects, missing trace IDs and late arrivals per machine and day."""
    return feed_quality.summarise_daily_feed_quality(logs_of(spark, data_dir))
