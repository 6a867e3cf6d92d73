"""Incremental backfill that recomputes only the facts a batch of logs can affect."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spikesieve.functions.times import truncate_time
from spikesieve.operators.cleaning import clean_logs
from spikesieve.operators.facts import (
    select_valid_facts,
    downsample,
    build_metric_key,
    validate_groups,
    with_window_timestamp,
)
from spikesieve.operators.joins import join_lookup
from spikesieve.operators.reach import find_affected_minutes
from spikesieve.operators.repeats import deduplicate_logs
from spikesieve.operators.scoring import flag_readings
from spikesieve.plans.fact_load import screened
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.schemas import FACT_GRAIN, SERIES_KEYS, SERIES_MINUTE_KEYS
from spikesieve.scratch import Workspace
from spikesieve.sources.batch_log import BATCH_ID
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import LandingTable
from spikesieve.sources.versions import collect_time_slices


class MissingSourceReadingsError(ValueError):
    """Stored facts cannot be rebuilt because the landing table is missing their source readings."""


@contextmanager
def rebuilt_groups(
    landing: LandingTable, batch: DataFrame, rules: FlagRules
) -> Iterator[DataFrame]:
    """Yield recomputed, validated groups for every minute affected by an already ingested batch.

    Affected days are identified first, so that only those days are scanned.
    """
    minute_col = col("window_timestamp")
    preceding_rows = rules.preceding_rows
    with Workspace(landing.spark, "reach") as workspace:
        batch_minutes = (
            with_window_timestamp(clean_logs(batch))
            .select(*SERIES_MINUTE_KEYS)
            .distinct()
        )
        batch_minutes = workspace.table(batch_minutes, "touched")
        batch_days = batch_minutes.withColumn(
            "window_timestamp", truncate_time("day", minute_col)
        )
        affected_days = find_affected_minutes(
            landing.day_census(), batch_days, preceding_rows
        )
        minute_counts = landing.minute_census(
            collect_time_slices(affected_days, minute_col)
        )
        affected_minutes = workspace.table(
            find_affected_minutes(minute_counts, batch_minutes, preceding_rows),
            "minutes",
        )

        readings = with_window_timestamp(
            clean_logs(
                landing.read_slices(collect_time_slices(affected_minutes, minute_col))
            )
        )
        flagged_df = flag_readings(
            join_lookup(readings, affected_minutes, *SERIES_MINUTE_KEYS), rules
        )
        # Keys are suffixed with the minute, so only groups in the same minute can collide.
        collision_candidates = minute_counts.join(
            affected_minutes.select(minute_col).distinct(), "window_timestamp", "semi"
        )
        yield validate_groups(
            downsample(flagged_df.filter("stale"), rules.version), collision_candidates
        )


def backfill(
    batch: DataFrame,
    landing: LandingTable,
    table: FactTable,
    quarantine: str,
    rules: FlagRules = DEFAULT_RULES,
) -> None:
    """Ingest the new rows of a late-arriving batch and upsert facts for the affected minutes.

    Affected minutes are derived from the whole batch, not just its new rows, so a retry still
    updates the facts if the previous run failed after writing to the landing table.

    Raises:
        MissingSourceReadingsError: If source readings are missing. Raised before any write.
    """
    _require_landing_coverage(batch, landing, table)
    landing.add(batch)
    quarantine = f"{quarantine}/{BATCH_ID}={landing.current().number}"
    with (
        rebuilt_groups(landing, batch, rules) as rebuilt_df,
        screened(deduplicate_logs(batch), rebuilt_df, quarantine) as groups,
    ):
        table.upsert(select_valid_facts(groups))


def _require_landing_coverage(
    batch: DataFrame, landing: LandingTable, table: FactTable
) -> None:
    """Raise if a stored fact counts more readings than the landing table contains.

    Only facts in the batch's series and time slices are checked.
    """
    late_readings = clean_logs(batch)
    time_slices = collect_time_slices(late_readings, col("measured_at"))
    stored_facts = table.read_slices(time_slices).join(
        late_readings.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "semi"
    )
    landing_counts = (
        with_window_timestamp(clean_logs(landing.read_slices(time_slices)))
        .groupBy(*FACT_GRAIN)
        .count()
    )
    signed_counts = stored_facts.select("metric_pk", "total_raw_points").union(
        landing_counts.select(build_metric_key(), -col("count"))
    )
    count_diffs = signed_counts.groupBy("metric_pk").agg(
        F.sum("total_raw_points").alias("readings")
    )
    if uncovered_count := count_diffs.filter(col("readings") > 0).count():
        raise MissingSourceReadingsError(
            f"{landing.path} lacks readings of {uncovered_count} facts in {table.path} next to the batch"
        )
