"""Upsert newly computed facts into stored facts by primary key."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from spikesieve.functions.columns import all_of, holds
from spikesieve.schemas import FACT_FLAG_COUNTS, FACT_MEASURES

# Columns that a load overwrites in an existing fact. The reading count and the version keep their
# values from the initial insert.
RECOMPUTED_COLUMNS = (*FACT_MEASURES, *FACT_FLAG_COUNTS)


def _join_on_metric_key(stored: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    """Join on ``metric_pk``, packing each side into a struct that is null if it has no row."""
    new = incoming.select("metric_pk", struct("*").alias("new"))
    old = stored.select("metric_pk", struct("*").alias("old"))
    return new.join(old, "metric_pk", how)


def merge_facts(
    stored: DataFrame, incoming: DataFrame, update_cols: Collection[str]
) -> DataFrame:
    """Upsert incoming facts, inserting new keys and leaving unmatched stored facts unchanged.

    For matched keys, ``update_cols`` are set to the incoming values, even if those are null.
    Incoming keys are marked as ``touched`` and include the stored fact, if any, as ``old``.
    """

    def merge_column(name: str) -> Column:
        first, second = ("new", "old") if name in update_cols else ("old", "new")
        value = when(col(first).isNotNull(), col(first)[name]).otherwise(
            col(second)[name]
        )
        return value.alias(name)

    is_upserted = col("new").isNotNull()
    return _join_on_metric_key(stored, incoming, "full").select(
        *map(merge_column, stored.columns),
        is_upserted.alias("touched"),
        when(is_upserted, col("old")).alias("old"),
    )


def preview_merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report how upserting each incoming fact would change the table and the alert list."""
    new, old = col("new"), col("old")
    unchanged = all_of(new[name].eqNullSafe(old[name]) for name in RECOMPUTED_COLUMNS)
    is_alert = new["is_true_anomaly_triggered"] > 0
    was_alert = holds(old["is_true_anomaly_triggered"] > 0)
    change_kind = (
        when(old.isNull(), "insert").when(unchanged, "same").otherwise("update")
    )
    alert_change = when(is_alert & ~was_alert, "raised").when(
        was_alert & ~is_alert, "withdrawn"
    )
    return _join_on_metric_key(stored, incoming, "left").select(
        "metric_pk",
        "new.window_timestamp",
        "new.machine_id",
        change_kind.alias("change_kind"),
        new["total_raw_points"].alias("new_points"),
        old["total_raw_points"].alias("stored_points"),
        alert_change.alias("alert_change"),
    )
