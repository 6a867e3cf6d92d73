"""Queries that build, merge, validate and export minute facts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spikesieve.analysis import feed_quality, inspection, rollups
from spikesieve.operators.facts import (
    select_valid_facts,
    build_minute_groups,
    find_invalid_groups,
)
from spikesieve.operators.merge import preview_merge
from spikesieve.plans.archive import build_tier_inventory
from spikesieve.plans.backfill import backfill
from spikesieve.plans.end_to_end import process_delivery
from spikesieve.plans.exports import export_snapshot
from spikesieve.plans.fact_load import load_facts, recompute_facts
from spikesieve.queries.inputs import (
    copy_fact_table,
    copy_landing_table,
    prepare_delivery,
    get_stored_facts,
    logs_of,
    get_clean_readings,
)
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.scratch import create_scratch_folder
from spikesieve.session import run_concurrently
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.tables import LATE_LOGS, read_table

# A longer window frame lets the second and third spikes of a burst be flagged too.
LONG_FRAME_RULES = FlagRules(preceding_rows=30, version="v1.1.0")


def minute_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new minute fact table from the landing table: clean, flag, downsample, write."""
    fact_table = FactTable(spark, create_scratch_folder(spark, "facts"))
    load_facts(
        logs_of(spark, data_dir), fact_table, create_scratch_folder(spark, "quarantine")
    )
    return fact_table.read().drop("updated_at")


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert facts computed from the landing table into a copy of the stored fact table."""
    fact_table = copy_fact_table(spark, data_dir)
    load_facts(
        logs_of(spark, data_dir), fact_table, create_scratch_folder(spark, "quarantine")
    )
    return fact_table.read().drop("updated_at")


def fact_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts an upsert would insert or update and the alerts it would raise or clear."""
    incoming_facts = select_valid_facts(
        build_minute_groups(get_clean_readings(spark, data_dir))
    )
    return preview_merge(get_stored_facts(spark, data_dir), incoming_facts)


def csv_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from delivered CSV files to per-machine KPIs."""
    scratch_dir = create_scratch_folder(spark, "run")
    source_path, fact_table = run_concurrently(
        spark,
        lambda: prepare_delivery(spark, data_dir),
        lambda: copy_fact_table(spark, data_dir),
    )
    return process_delivery(
        spark,
        source_path,
        f"{scratch_dir}/landing",
        fact_table,
        f"{scratch_dir}/quarantine",
    )


def late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then backfill the late batch, recomputing only the affected facts."""
    scratch_dir = create_scratch_folder(spark, "backfill")
    fact_table = FactTable(spark, f"{scratch_dir}/facts")
    landing, _ = run_concurrently(
        spark,
        lambda: copy_landing_table(spark, data_dir),
        lambda: load_facts(
            logs_of(spark, data_dir), fact_table, f"{scratch_dir}/quarantine"
        ),
    )
    backfill(
        read_table(spark, data_dir, LATE_LOGS),
        landing,
        fact_table,
        f"{scratch_dir}/late_quarantine",
    )
    return fact_table.read().drop("updated_at")


def landing_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 30)
) -> DataFrame:
    """Archive logs before ``cutoff``; return each row's tier, with flags for unarchived rows."""
    landing = copy_landing_table(spark, data_dir)
    landing.archive(cutoff, DEFAULT_RULES.preceding_rows)
    return build_tier_inventory(landing)


def fact_recompute_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all facts with a 31-row window frame, including the old rules' flag counts."""
    scratch_dir = create_scratch_folder(spark, "revised")
    logs = logs_of(spark, data_dir)
    return recompute_facts(
        logs, f"{scratch_dir}/facts", f"{scratch_dir}/quarantine", LONG_FRAME_RULES
    )


def rejected_fact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minute groups with key collisions, IDs that are too long or numeric overflow."""
    return find_invalid_groups(get_clean_readings(spark, data_dir))


def fact_time_range_lookup(
    spark: SparkSession,
    data_dir: str,
    machine_id: str = "TST-00007",
    start: datetime = datetime(2026, 3, 16),
    end: datetime = datetime(2026, 3, 23),
) -> DataFrame:
    """Store the facts by time and machine, then look up one machine's facts for a time range."""
    return (
        copy_fact_table(spark, data_dir)
        .lookup(machine_id, start, end)
        .drop("updated_at")
    )


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts against the landing table's readings per machine and day."""
    return feed_quality.reconcile(
        get_clean_readings(spark, data_dir), get_stored_facts(spark, data_dir)
    )


def audit_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as a CSV snapshot and return its verified control totals."""
    return export_snapshot(
        get_stored_facts(spark, data_dir), create_scratch_folder(spark, "snapshot")
    )


def machine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readings, flags and clean voltage per machine."""
    return inspection.summarise_machines(get_stored_facts(spark, data_dir))


def true_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all facts with true anomalies, oldest first."""
    return inspection.list_anomaly_minutes(get_stored_facts(spark, data_dir))


def noise_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all facts with readings flagged as noise, oldest first."""
    return inspection.list_noise_minutes(get_stored_facts(spark, data_dir))


def fact_rollup_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each channel's minute facts to hourly and daily grain."""
    return rollups.roll_up(get_stored_facts(spark, data_dir))
