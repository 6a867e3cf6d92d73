"""Tests that archiving old logs loses no rows and preserves flags and facts for retained days."""

import pytest

from spikesieve.operators.facts import select_valid_facts, build_minute_groups
from spikesieve.plans.archive import read_logs_with_context, build_tier_inventory
from spikesieve.plans.backfill import backfill
from spikesieve.plans.fact_load import load_facts
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import ArchiveMismatchError, LandingTable
from spikesieve.sources.versions import LoadTransaction
from tests.builders import at, make_log, make_logs_df, make_readings_df, make_series
from tests.comparison import assert_same_rows

OLD_LOGS = [make_log(-86_400, voltage=-99.0), *make_series([5.0] * 11, step=5)]
OLD_LOGS += [make_log(500, channel_id=None, received_at=at(59))]
NEW_LOGS = [
    make_log(60, voltage=9.0, received_at=at(0)),
    make_log(61),
    make_log(machine_id=None, received_at=at(60)),
]


@pytest.fixture
def landing(spark, tmp_path):
    make_logs_df(spark, OLD_LOGS + NEW_LOGS).write.parquet(f"{tmp_path}/landing")
    return LandingTable(spark, f"{tmp_path}/landing")


def test_rows_are_removed_only_after_archive_is_verified(spark, landing, monkeypatch):
    original_append = LoadTransaction.append

    def append_with_data_loss(transaction, dataset, df):
        return original_append(
            transaction, dataset, df.limit(3) if dataset.name == "archive" else df
        )

    with monkeypatch.context() as patch, pytest.raises(ArchiveMismatchError):
        patch.setattr(LoadTransaction, "append", append_with_data_loss)
        landing.archive(at(60), 10)
    assert_same_rows(landing.read(), make_logs_df(spark, OLD_LOGS + NEW_LOGS))

    for seconds in (0, 60, 60):
        landing.archive(at(seconds), 10)
    assert_same_rows(landing.archived(), make_logs_df(spark, OLD_LOGS))
    assert_same_rows(landing.read(), make_logs_df(spark, NEW_LOGS))
    archived = [
        (row["log_id"], "archive", row in OLD_LOGS[2:12], None) for row in OLD_LOGS
    ]
    retained = [
        (row["log_id"], "landing", False, is_noise)
        for row, is_noise in zip(NEW_LOGS, (1, 0, None))
    ]
    inventory_df = build_tier_inventory(landing).select(
        "log_id", "tier", "is_context", "is_noise"
    )
    assert_same_rows(inventory_df, archived + retained)


def test_context_rows_produce_no_facts_and_backfill_reads_archive(
    spark, landing, tmp_path
):
    landing.archive(at(60), 10)
    table = FactTable(spark, f"{tmp_path}/facts")
    load_facts(
        read_logs_with_context(landing),
        table,
        f"{tmp_path}/bad",
        since=landing.cutoff(),
    )
    counts_df = table.read().select(
        "window_timestamp", "total_raw_points", "is_noise_intercepted"
    )
    assert_same_rows(counts_df, [(at(60), 2, 1)])

    late_logs = [make_log(58, voltage=7.5)]
    backfill(
        make_logs_df(spark, late_logs + OLD_LOGS[1:3]),
        landing,
        table,
        f"{tmp_path}/bad",
    )
    expected_df = select_valid_facts(
        build_minute_groups(make_readings_df(spark, OLD_LOGS + NEW_LOGS + late_logs))
    )
    assert_same_rows(table.read().drop("updated_at"), expected_df)


def test_rejects_cutoff_not_on_minute_boundary(landing):
    with pytest.raises(ValueError, match="whole minute"):
        landing.archive(at(61), 10)
